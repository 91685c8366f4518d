-- A row per reviewed, dated sheet row of any age and name in its alert cell.
-- uses: tagged_sheet
SELECT *, unnest(names) AS alert, generate_subscripts(names, 1)::INT AS piece_no
FROM tagged_sheet WHERE is_dated AND is_reviewed
