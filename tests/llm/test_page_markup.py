"""Main text of pages with unusual but common markup, through Spark. The pages are made up for the test."""

from __future__ import annotations

from legacyshift.llm import page_text

FIRST = "The council met on Monday to discuss the new bridge over the river and its cost to the town."
SECOND = "Work begins in spring, and traffic will be led over the old road until the end of the year."


def test_no_text_is_lost_to_markup(spark):
    bodies = {
        "self-closed drawing": f"<p>{FIRST}</p><svg class='icon'/><p>{SECOND}</p>",
        "drawing": f"<p>{FIRST}</p><svg><title>Icon</title><path d='M0'/></svg><p>{SECOND}</p>",
        "unclosed button": f"<p>{FIRST}</p><button class=x><p>{SECOND}</p>",
        "unclosed noscript": f"<p>{FIRST}</p><noscript><p>{SECOND}</p>",
        "stray quote": f'<p title="5" tall">{FIRST}</p><p class=\'a>b\'>{SECOND}</p>',
        "script": f"<p>{FIRST}</p><script>if (a < b) document.write('<p>no</p>')</script><p>{SECOND}</p>",
    }
    pages = [(i, name, f"<html><body><article>{body}</article></body></html>") for i, (name, body) in enumerate(bodies.items())]
    title = "<article><header class='entry-header'><h1>New bridge</h1></header>"
    pages.append((90, "title", f"<html><body>{title}<p>{FIRST}</p><p>{SECOND}</p></article></body></html>"))
    pages += [(91, "empty", ""), (92, "null", None), (93, "bare", "a < b")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.url: r.text for r in page_text.page_report(rows).collect()}
    assert {name: found[name] for name in bodies} == dict.fromkeys(bodies, f"{FIRST}\n{SECOND}")
    assert found["title"] == f"New bridge\n{FIRST}\n{SECOND}"
    assert found["empty"] == found["null"] == ""
    assert page_text.page_report(rows.limit(0)).collect() == []
