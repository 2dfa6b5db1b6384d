-- Each file's records as lists of cells. The header is record 0.
WITH files AS (
    SELECT file_id, list_filter(
               list_transform(
                   regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '(?:"[^"]*"|[^"\n])+'),
                   lambda line: regexp_replace(line, '\r$', '')),
               lambda line: line != '') AS lines
    FROM purchase_files
), records AS (
    SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM files
), split AS (
    SELECT file_id, record_no, list_transform(
               regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
               lambda cell: if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)) AS cells
    FROM records
)
SELECT r.*, list_transform(
           h.cells, lambda name: translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS header
FROM split r JOIN split h ON h.file_id = r.file_id AND h.record_no = 0
