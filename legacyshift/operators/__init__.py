"""Schema-independent DataFrame operators. None of them knows about vehicles or fines."""
