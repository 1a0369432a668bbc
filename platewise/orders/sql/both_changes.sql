SELECT count(*) AS pizza_count
FROM {{assigned_lines}}
WHERE has_duration AND has_exclusions AND has_extras
