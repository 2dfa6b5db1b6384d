-- uses: resolve_columns
WITH forms AS (
    SELECT row_seq,
           TRY_CAST(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS number,
           regexp_extract(
               text, '^(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d)(?::(\d\d)(?:\.\d+)?)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
               ['y', 'm', 'd', 'h', 'mi', 's', 'sign', 'oh', 'om']) AS iso,
           regexp_extract(
               text, '^(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?$', ['m', 'd', 'y', 'h', 'mi', 's']) AS us
    FROM (SELECT row_seq, regexp_replace(event_time, '^[\s\v]+|[\s\v]+$', '', 'g') AS text FROM resolve_columns)
), parts AS (
    SELECT row_seq, number, if(iso.sign = '-', -1, 1) AS sign,
           ('0' || iso.y || us.y)::INT AS y, ('0' || iso.m || us.m)::INT AS m, ('0' || iso.d || us.d)::INT AS d,
           ('0' || iso.h || us.h)::INT AS h, ('0' || iso.mi || us.mi)::INT AS mi, ('0' || iso.s || us.s)::INT AS s,
           ('0' || iso.oh)::INT AS oh, ('0' || iso.om)::INT AS om
    FROM forms
)
SELECT row_seq, nullif(CASE
           WHEN abs(number) < 1e15 THEN trunc(number)::BIGINT
           WHEN y > 0 AND greatest(h, oh) < 24 AND greatest(mi, s, om) < 60
           THEN (TRY(make_date(y, m, d)) - DATE '1970-01-01') * 86400
                + h * 3600 + mi * 60 + s - sign * (oh * 3600 + om * 60)
       END, 0) AS event_time
FROM parts
