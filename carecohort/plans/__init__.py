"""Jobs: functions of a :class:`~carecohort.tables.Tables` (and an as-of date) to DataFrames."""
