WITH lines AS (
    SELECT expense_date, trim(expense_amount, ' ') SIMILAR TO '\(.*\)' AS is_credit,
           regexp_matches(expense_amount, '\d,\d\d?[^0-9.,]*$') AS has_comma,
           regexp_replace(expense_amount, '[^0-9.-]', '', 'g') AS digits,
           if(has_comma, replace(regexp_replace(expense_amount, '[^0-9,-]', '', 'g'), ',', '.'), digits) AS respelled,
           try_cast(digits AS DECIMAL(18, 2)) AS booked, try_cast(respelled AS DECIMAL(18, 2)) AS amount,
           if(is_credit, -abs(amount), amount) AS meant
    FROM gd_expenses
    WHERE trim(expense_type, ' ') <> ''
)
SELECT date_trunc('month', expense_date)::DATE AS expense_month,
       concat_ws(' and ', if(is_credit, 'parentheses', NULL), if(has_comma, 'decimal comma', NULL)) AS cause,
       count(*) AS line_count, sum(booked) AS booked_amount, sum(meant) AS meant_amount,
       booked_amount - meant_amount AS overstated_amount
FROM lines
WHERE booked <> meant AND abs(booked) < 100000000
GROUP BY expense_month, cause
