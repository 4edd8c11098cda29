-- The BIN row of each distinct clearing card: first shape by popularity (ties: longer segment,
-- smaller start) whose segment and card length match.
WITH cards AS (
  SELECT DISTINCT regexp_replace(substring(line, 43, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS card FROM clearing_lines
  WHERE length(line) IN (299, 500) AND regexp_replace(substring(line, 43, 19), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
), shapes AS (
  SELECT TRY_CAST(start_pos AS INTEGER) AS sp, length(the_card_segment) AS sl, count(*) AS n FROM card_bins GROUP BY 1, 2
), ranked AS (
  SELECT sp, sl, row_number() OVER (ORDER BY n DESC, sl DESC, sp ASC) AS pr FROM shapes WHERE sp IS NOT NULL
), cand AS (
  SELECT c.card, r.pr, b.the_card_segment AS segment, b.bank_code, b.card_type, b.card_len, b.start_pos
  FROM cards c JOIN ranked r ON length(c.card) >= r.sp + r.sl - 1
  JOIN card_bins b ON TRY_CAST(b.start_pos AS INTEGER) = r.sp AND length(b.the_card_segment) = r.sl
                  AND substring(c.card, r.sp, r.sl) = b.the_card_segment
                  AND TRY_CAST(b.card_len AS INTEGER) = length(c.card)
)
SELECT card, segment, bank_code, card_type, card_len, start_pos FROM cand
QUALIFY row_number() OVER (PARTITION BY card ORDER BY pr, segment, bank_code, card_type, card_len, start_pos) = 1
