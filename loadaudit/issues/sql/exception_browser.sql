-- uses: open_exceptions
SELECT *
FROM open_exceptions
WHERE upper(rtrim(rule_name, ' ')) IN ('OVERLOAD', 'TIMEOVERLAP', 'DEPARTMENTMISMATCH')
    AND upper(rtrim(severity, ' ')) = 'HIGH'
