-- Tokens per repository owner; claims that are no JSON have none.
SELECT CASE WHEN json_valid(claims) THEN json_extract_string(claims, '$.repository_owner') END AS repository_owner,
       count(*) AS tokens, count(*) FILTER (WHERE NOT json_valid(claims)) AS unreadable
FROM ci_tokens WHERE trim(claims) <> '' GROUP BY ALL
