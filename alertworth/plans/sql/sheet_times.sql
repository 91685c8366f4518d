-- Every readable time text of the sheet, with its instant in UTC.
SELECT text, try(make_timestamp(part.y::INT, part.mo::INT, part.d::INT, 0, 0, 0))
    + to_minutes(hour * 60 + minute - offset_minutes) + to_microseconds((second * 1000000)::BIGINT) AS instant
FROM (
    SELECT *,
        ('0' || part.h)::INT AS hour,
        ('0' || part.mi)::INT AS minute,
        ('0' || part.s)::DECIMAL(18, 6) AS second,
        (('0' || part.oh)::INT * 60 + ('0' || part.om)::INT) * if(part.sign = '-', -1, 1) AS offset_minutes
    FROM (
        SELECT text, regexp_extract(
            regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
            '^(\d{4})-(\d\d)-(\d\d)(?:[ T](\d\d):(\d\d)(?::(\d\d(?:\.\d{1,6})?))?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'sign', 'oh', 'om']) AS part
        FROM (SELECT added_at AS text FROM review_sheet UNION SELECT date_reviewed FROM review_sheet)
    )
)
WHERE part.y > '0000' AND hour < 24 AND minute < 60 AND second < 60 AND abs(offset_minutes) <= 18 * 60
