-- The order in which a run gives out ids.
FROM (
    VALUES ('Overload', 1), ('Unassigned', 2), ('DepartmentMismatch', 3), ('DuplicateSection', 4),
        ('TimeOverlap', 5)
) AS rule_order(rule_name, turn)
