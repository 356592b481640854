"""The vehicle-register and traffic-fine migration, its reconciliation and its reports."""
