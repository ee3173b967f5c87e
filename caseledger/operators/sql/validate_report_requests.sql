SELECT request_id, program_id, month_text,
       CASE WHEN regexp_full_match(month_text, '(0?[1-9]|1[0-2])/[0-9]{4}') AND right(month_text, 4) <> '0000'
            THEN make_date(CAST(right(month_text, 4) AS BIGINT), CAST(split_part(month_text, '/', 1) AS BIGINT), 1) END AS report_month,
       coalesce(regexp_full_match(month_text, '(0?[1-9]|1[0-2])/[0-9]{4}') AND right(month_text, 4) <> '0000', false) AS valid
FROM report_requests
