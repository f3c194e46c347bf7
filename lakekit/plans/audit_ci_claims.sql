-- Identity claims of every CI token and their verdict against the trusted repository.
WITH t AS (
  SELECT token_id, issued_at, claims,
         coalesce(CASE WHEN json_valid(claims) THEN json_type(claims) = 'OBJECT' END, false) AS is_object
  FROM ci_tokens
),
c AS (
  SELECT token_id, issued_at, is_object,
         CASE WHEN is_object AND json_type(claims, '$.sub') = 'VARCHAR' THEN json_extract_string(claims, '$.sub') END AS sub,
         CASE WHEN is_object AND json_type(claims, '$.actor') = 'VARCHAR' THEN json_extract_string(claims, '$.actor') END AS actor,
         CASE WHEN is_object AND json_type(claims, '$.repository') = 'VARCHAR' THEN json_extract_string(claims, '$.repository') END AS repository,
         CASE WHEN is_object AND json_type(claims, '$.repository_owner') = 'VARCHAR' THEN json_extract_string(claims, '$.repository_owner') END AS repository_owner
  FROM t
)
SELECT token_id, issued_at, sub, actor, repository, repository_owner,
       CASE WHEN NOT is_object OR sub IS NULL OR actor IS NULL OR repository IS NULL OR repository_owner IS NULL THEN 'invalid'
            WHEN repository_owner <> 'northwind-data' THEN 'wrong_owner'
            WHEN repository <> 'northwind-data/survey-platform' THEN 'wrong_repository'
            ELSE 'accepted' END AS verdict
FROM c
