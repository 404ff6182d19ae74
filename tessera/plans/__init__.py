"""End-to-end jobs and reports. Each public job takes (spark, data_root) and returns
a DataFrame; the building blocks they share live in ``operators`` and ``functions``."""
