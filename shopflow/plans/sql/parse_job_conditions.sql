WITH j AS (
  SELECT task_id, condition_json AS txt,
         CASE WHEN json_valid(condition_json) THEN json_type(condition_json) = 'OBJECT' ELSE false END AS is_obj
  FROM task_conditions
), k AS (
  SELECT task_id, is_obj,
    CASE WHEN is_obj THEN json_type(txt, '$.startDate') END AS t_sd, CASE WHEN is_obj THEN json_extract_string(txt, '$.startDate') END AS v_sd,
    CASE WHEN is_obj THEN json_type(txt, '$.endDate') END AS t_ed, CASE WHEN is_obj THEN json_extract_string(txt, '$.endDate') END AS v_ed,
    CASE WHEN is_obj THEN json_type(txt, '$.startAge') END AS t_sa, CASE WHEN is_obj THEN json_extract_string(txt, '$.startAge') END AS v_sa,
    CASE WHEN is_obj THEN json_type(txt, '$.endAge') END AS t_ea, CASE WHEN is_obj THEN json_extract_string(txt, '$.endAge') END AS v_ea
  FROM j
), p AS (
  SELECT *,
    CASE WHEN t_sd = 'VARCHAR' AND regexp_full_match(trim(v_sd, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(v_sd, ' ') AS DATE) END AS sd,
    CASE WHEN t_ed = 'VARCHAR' AND regexp_full_match(trim(v_ed, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(trim(v_ed, ' ') AS DATE) END AS ed,
    CASE WHEN t_sa IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_sa AS INTEGER)
         WHEN t_sa = 'VARCHAR' AND regexp_full_match(trim(v_sa, ' '), '-?[0-9]+') THEN TRY_CAST(trim(v_sa, ' ') AS INTEGER) END AS sa,
    CASE WHEN t_ea IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_ea AS INTEGER)
         WHEN t_ea = 'VARCHAR' AND regexp_full_match(trim(v_ea, ' '), '-?[0-9]+') THEN TRY_CAST(trim(v_ea, ' ') AS INTEGER) END AS ea
  FROM k
), q AS (
  SELECT *, is_obj
    AND (t_sd IS NULL OR t_sd = 'NULL' OR sd IS NOT NULL)
    AND (t_ed IS NULL OR t_ed = 'NULL' OR ed IS NOT NULL)
    AND (t_sa IS NULL OR t_sa = 'NULL' OR sa IS NOT NULL)
    AND (t_ea IS NULL OR t_ea = 'NULL' OR ea IS NOT NULL) AS ok
  FROM p
)
SELECT task_id,
  CASE WHEN ok THEN sd END AS start_date, CASE WHEN ok THEN ed END AS end_date,
  CASE WHEN ok THEN sa END AS start_age, CASE WHEN ok THEN ea END AS end_age, ok AS valid
FROM q
