-- uses: resolve_columns
WITH numbers AS (
    SELECT row_seq,
           TRY_CAST(regexp_extract(value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1)
                    AS DOUBLE) AS number
    FROM resolve_columns
)
SELECT row_seq, CASE WHEN isfinite(number) AND number > 0 THEN number END AS value FROM numbers
