"""DataFrame -> DataFrame operators: rules, constraints, joins, reports and analytics."""
