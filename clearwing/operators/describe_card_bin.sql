-- Each BIN row in table order with its bank name, label lists [l1,l2,...] (unknown codes keep an
-- empty slot) and south-card text.
WITH bins AS (SELECT row_number() OVER () AS row_no, * FROM card_bins),
labels AS (
  SELECT code, regexp_replace(arg_max(label, line_no), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label FROM code_labels WHERE list_name = 'choose_item' GROUP BY code
),
banks AS (SELECT code, arg_max(label, line_no) AS label FROM code_labels WHERE list_name = 'bank_directory' GROUP BY code)
SELECT b.row_no, b.the_card_segment, coalesce(k.label, '') AS bank_name,
       (SELECT '[' || coalesce(string_agg(coalesce(l.label, ''), ',' ORDER BY u.pos), '') || ']'
        FROM (SELECT unnest(string_split(b.issuing_institution, ',')) AS code, generate_subscripts(string_split(b.issuing_institution, ','), 1) AS pos) u
        LEFT JOIN labels l ON u.code = l.code) AS issuing_institution,
       (SELECT '[' || coalesce(string_agg(coalesce(l.label, ''), ',' ORDER BY u.pos), '') || ']'
        FROM (SELECT unnest(string_split(b.issuing_object, ',')) AS code, generate_subscripts(string_split(b.issuing_object, ','), 1) AS pos) u
        LEFT JOIN labels l ON u.code = l.code) AS issuing_object,
       (SELECT '[' || coalesce(string_agg(coalesce(l.label, ''), ',' ORDER BY u.pos), '') || ']'
        FROM (SELECT unnest(string_split(b.card_level, ',')) AS code, generate_subscripts(string_split(b.card_level, ','), 1) AS pos) u
        LEFT JOIN labels l ON u.code = l.code) AS card_level,
       (SELECT '[' || coalesce(string_agg(coalesce(l.label, ''), ',' ORDER BY u.pos), '') || ']'
        FROM (SELECT unnest(string_split(b.partner, ',')) AS code, generate_subscripts(string_split(b.partner, ','), 1) AS pos) u
        LEFT JOIN labels l ON u.code = l.code) AS partner,
       (SELECT '[' || coalesce(string_agg(coalesce(l.label, ''), ',' ORDER BY u.pos), '') || ']'
        FROM (SELECT unnest(string_split(b.currency, ',')) AS code, generate_subscripts(string_split(b.currency, ','), 1) AS pos) u
        LEFT JOIN labels l ON u.code = l.code) AS currency,
       (SELECT '[' || coalesce(string_agg(coalesce(l.label, ''), ',' ORDER BY u.pos), '') || ']'
        FROM (SELECT unnest(string_split(b.medium, ',')) AS code, generate_subscripts(string_split(b.medium, ','), 1) AS pos) u
        LEFT JOIN labels l ON u.code = l.code) AS medium,
       (SELECT '[' || coalesce(string_agg(coalesce(l.label, ''), ',' ORDER BY u.pos), '') || ']'
        FROM (SELECT unnest(string_split(b.functions, ',')) AS code, generate_subscripts(string_split(b.functions, ','), 1) AS pos) u
        LEFT JOIN labels l ON u.code = l.code) AS functions,
       (SELECT '[' || coalesce(string_agg(coalesce(l.label, ''), ',' ORDER BY u.pos), '') || ']'
        FROM (SELECT unnest(string_split(b.special_func, ',')) AS code, generate_subscripts(string_split(b.special_func, ','), 1) AS pos) u
        LEFT JOIN labels l ON u.code = l.code) AS special_func,
       CASE WHEN b.south_card = '1' THEN '是' ELSE '否' END AS south_card_text
FROM bins b LEFT JOIN banks k ON b.bank_code = k.code
