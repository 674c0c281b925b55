-- A freshly seeded rules table holds exactly the given rows.
SELECT tag, name, "constraint" FROM quality_rules
