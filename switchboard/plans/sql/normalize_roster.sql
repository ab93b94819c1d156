-- Trimmed, accent-folded roster names with rebuilt codes.
WITH names AS (
    SELECT idx, emp_code,
           strip_accents(regexp_replace(first_name, '^[\s ]+|[\s ]+$', '', 'g')) AS first_name,
           strip_accents(regexp_replace(last_name, '^[\s ]+|[\s ]+$', '', 'g')) AS last_name
    FROM agents
)
SELECT idx, first_name, last_name,
       CAST(idx AS VARCHAR) || upper(substr(first_name, 1, 1)) || upper(substr(last_name, 1, 1)) AS code,
       coalesce(CAST(idx AS VARCHAR) || upper(substr(first_name, 1, 1)) || upper(substr(last_name, 1, 1))
                = emp_code, false) AS matches
FROM names
