-- uses: clean_sheet
SELECT payment_id, source_file, row_no, reviewed, risk_status_enum,
    min(added_at) OVER payment AS first_added_at,
    list_sort(list_distinct(flatten(list(names) OVER payment))) AS alerts,
    count(*) OVER payment AS sheet_rows
FROM clean_sheet WHERE payment_id <> ''
WINDOW payment AS (PARTITION BY payment_id)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY source_file DESC, row_no DESC) = 1
