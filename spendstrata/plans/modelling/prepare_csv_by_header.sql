WITH split AS (
    SELECT file_name, line_no,
           [regexp_replace(trim(f, ' '), '^"(.*)"$', '\1')
            FOR f IN string_split(if(line_no = 1, regexp_replace(line, '^\x{FEFF}', ''), line), ',')] AS bare
    FROM export_lines
),
picked AS (
    SELECT file_name, data.line_no,
           [data.bare[list_position(header.bare, title)] FOR title IN
            ['Channel', 'Region', 'Fresh', 'Milk', 'Grocery', 'Frozen', 'Detergents_Paper', 'Delicassen']] AS texts
    FROM split data JOIN split header USING (file_name)
    WHERE data.line_no > 1 AND header.line_no = 1 AND len(data.bare) = 8 AND len(header.bare) = 8
),
typed AS (
    SELECT file_name, line_no,
           [if(regexp_full_match(f, '-?[0-9]+'), try_cast(f AS INT), NULL) FOR f IN texts[:2]] AS codes,
           [if(regexp_full_match(f, '[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?'), try_cast(f AS DOUBLE), NULL)
            FOR f IN texts[3:]] AS v
    FROM picked
),
accepted AS (
    SELECT file_name, line_no, codes[1] AS channel_code, codes[2] AS region_code, v[1] AS fresh, v[2] AS milk,
           v[3] AS grocery, v[4] AS frozen, v[5] AS detergents_paper, v[6] AS delicassen
    FROM typed
    WHERE list_count(codes) = 2 AND list_count(v) = 6 AND list_min(v) >= 0 AND isfinite(list_max(v))
)
SELECT *,
       coalesce((ln(1 + COLUMNS('^(fresh|milk|grocery|frozen|detergents_paper|delicassen)$'))
                 - avg(ln(1 + COLUMNS('^(fresh|milk|grocery|frozen|detergents_paper|delicassen)$'))) OVER ())
                / nullif(stddev_pop(ln(1 + COLUMNS('^(fresh|milk|grocery|frozen|detergents_paper|delicassen)$'))) OVER (), 0),
                0) AS "z_\1"
FROM accepted
