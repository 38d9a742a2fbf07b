"""rollcall: a PySpark warehouse for a volunteer-run after-school programme.

The package turns the raw operational feeds of the programme (schools,
school-years, sections, slots, scheduled classes, volunteer stints,
children, enrolments, holidays and JSON attendance forms) into cleaned
entities, session-delivery facts, dashboards, data-quality audits and
migration feeds for a new application database.

Layout:

* ``sources``   -- declared schemas, raw readers and table sinks.
* ``functions`` -- column expressions (text cleaning, calendars, rates).
* ``operators`` -- domain-free ``DataFrame -> DataFrame`` building blocks.
* ``plans``     -- the warehouse jobs composed from the operators.
* ``streaming`` -- Structured Streaming ingestion of attendance forms.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
