-- The relations that the report definitions share. Each definition is appended to this WITH clause.
WITH RECURSIVE
closed AS (SELECT DATE '2025-11-01' AS date_slice),

history AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE
        AS date_slice
),

bands (short_label, lowest, highest) AS (
    VALUES ('0_3', 0, 3), ('3_6', 4, 6), ('6_plus', 7, 2147483647)
),

-- The spellings that belong to each property class.
classes (object_class, property_class) AS (
    VALUES
        ('Загородная', 'country_house'),
        ('Вторичная', 'secondary_apartment'),
        ('Квартира', 'secondary_apartment'),
        ('Коммерческая', 'commercial'),
        ('Новостройка', 'new_building'),
        ('Новостройки', 'new_building'),
        ('Прочие поступления', 'other_income')
),

snapshots AS (SELECT * FROM employees WHERE day(period) = 1),

-- Agents' main posts in any department, with both tenures and their bands.
agent_posts AS (
    SELECT
        posts.*,
        'experience_' || recorded.short_label AS experience,
        'experience_' || computed.short_label AS old_experience,
        recorded.short_label AS short_experience,
        computed.short_label AS short_old_experience
    FROM (
        SELECT
            *,
            period AS date_slice,
            employee_id AS rieltor_id,
            employee_name AS rieltor_name,
            experience_month AS experience_ten_days,
            (date_diff('month', date_employment, period) + (day(date_employment) <= 10)::INT)::INT
                AS old_experience_ten_days
        FROM snapshots
        WHERE employee_status_priority
          AND employee_type = 'Специалист отдела продаж'
          AND employee_work_type = 'Риэлтор'
    ) AS posts
    LEFT JOIN bands AS recorded
        ON experience_ten_days BETWEEN recorded.lowest AND recorded.highest
    LEFT JOIN bands AS computed
        ON old_experience_ten_days BETWEEN computed.lowest AND computed.highest
),

-- The sales roster, with the departments that it admits.
sales_agents AS (
    SELECT * FROM agent_posts
    WHERE department_name IN (
        'Отдел новостроек', 'Отдел продаж', 'Департамент межрегиональных сделок',
        'Департамент новостроек', 'Департамент продаж', 'Отдел загородной недвижимости',
        'Отдел коммерческой недвижимости', 'Отдел межрегиональных и международных сделок'
    )
),

-- The strict roster, with the departments and work statuses that it admits.
strict_agents AS (
    SELECT * FROM agent_posts
    WHERE department_name IN (
        'Департамент межрегиональных сделок', 'Департамент новостроек',
        'Департамент коммерческой недвижимости', 'Департамент продаж',
        'Отдел загородной недвижимости', 'Отдел коммерческой недвижимости', 'Отдел новостроек',
        'Отдел продаж'
    )
      AND employee_work_status IN ('В ежегодном отпуске', 'В работе', 'Приостановить прием заявок')
      AND NOT employee_group_0
),

-- Each line's verdicts, from the statuses, tickets and revenue types of the two source systems.
commission_verdicts AS (
    SELECT
        *,
        kosmos = 0 AND deal_status = 'Закрыта (успех)' AND deal_sub_type <> 'Общий' AS closed_in_0,
        kosmos = 1 AND deal_status = 'Закрыта' AND revenue_type = 'Сделка'
            AND lower(mortgage_ticket_type) IN ('покупка', 'продажа') AS closed_in_1,
        lower(mortgage_ticket_type) <> 'общее'
            AND starts_with(lower(revenue_type), 'комиссия') AS fits_pattern,
        mortgage_ticket_type IN (
            'Новостройки', 'Покупка вторичная', 'Покупка гаражи', 'Покупка загородной',
            'Покупка коммерческой', 'Продажа вторичная', 'Продажа гаражи', 'Продажа загородной'
        ) AS listed_ticket,
        revenue_type IN (
            'Комиссия (покупатель / наниматель)', 'Комиссия (продавец / наймодатель)',
            'Комиссия (услуга)'
        ) AS listed_revenue,
        (date_close_month IS NOT NULL AND lower(employee_group_0) = 'нет') IS TRUE AS rule_base,
        (rule_base AND (closed_in_1 OR closed_in_0 AND fits_pattern)) IS TRUE AS rule_pattern,
        (rule_base AND (closed_in_1 OR closed_in_0 AND listed_ticket AND listed_revenue)) IS TRUE
            AS rule_strict
    FROM interregional_commissions
),

-- Every row of both deal feeds, with its class and its verdict under each rule.
feed_rows AS (
    SELECT
        *,
        date_trunc('month', deal_date)::DATE AS date_slice,
        loaded_at >= date_trunc('month', deal_date) + INTERVAL 1 MONTH + INTERVAL 3 DAY AS late,
        property_class IS NOT NULL AS classed,
        (property_class = 'country_house') IS TRUE AS country_house,
        (property_class = 'secondary_apartment') IS TRUE AS secondary_apartment,
        (property_class = 'commercial') IS TRUE AS commercial,
        (property_class = 'new_building') IS TRUE AS new_building,
        (property_class = 'other_income') IS TRUE AS other_income
    FROM (
        SELECT
            'local' AS source, deal_id, rieltor_id, date_deal_findep AS deal_date, city_name,
            object_class, employee_group_0, scripts_indicator, loaded_at,
            (date_deal_findep IS NOT NULL AND lower(employee_group_0) = 'нет'
                AND lower(deal_type_sell_buyer) IN ('покупка', 'продажа')) IS TRUE AS rule_base,
            rule_base AS rule_pattern,
            rule_base AS rule_strict
        FROM deals
        UNION ALL
        SELECT
            'interregional', deal_id, rieltor_id, date_close_month::TIMESTAMP, city_name,
            object_class, employee_group_0, scripts_indicator, loaded_at,
            rule_base, rule_pattern, rule_strict
        FROM commission_verdicts
    )
    LEFT JOIN classes USING (object_class)
),

base_facts AS (SELECT * FROM feed_rows WHERE rule_base),
strict_facts AS (SELECT * FROM feed_rows WHERE rule_strict),
local_facts AS (SELECT * FROM base_facts WHERE source = 'local'),

counted_deposits AS (
    SELECT *, date_trunc('month', date_deposit)::DATE AS date_slice
    FROM deposits
    WHERE date_deposit IS NOT NULL AND lower(employee_group_0) = 'нет'
),

-- Each classed fact with every sales roster row of its agent and month. The city is the deal's.
pairs AS (
    SELECT
        f.*, a.hsd_name, a.msd_name, a.rieltor_name, a.date_employment,
        a.experience_ten_days, a.old_experience_ten_days, a.experience, a.old_experience
    FROM base_facts AS f JOIN sales_agents AS a USING (date_slice, rieltor_id)
    WHERE classed
),

details AS (
    SELECT
        date_slice, rule_pattern, rule_strict,
        deal_date, city_name, hsd_name, msd_name, rieltor_name, rieltor_id, date_employment,
        experience_ten_days, old_experience_ten_days, experience, old_experience,
        country_house, secondary_apartment, commercial, new_building, other_income,
        scripts_indicator
    FROM pairs
),

-- What each pair of the closed month adds to the summary.
summary_parts AS (
    SELECT
        rule_strict, city_name, hsd_name, msd_name, rieltor_name, rieltor_id,
        experience_ten_days, old_experience_ten_days,
        (pairs.experience IS NOT NULL)::INT AS experience,
        (pairs.old_experience IS NOT NULL)::INT AS old_experience,
        if(experience_ten_days BETWEEN 0 AND 3, 1, 0) AS experience_0_3,
        if(experience_ten_days BETWEEN 4 AND 6, 1, 0) AS experience_3_6,
        if(experience_ten_days >= 7, 1, 0) AS experience_6_plus,
        if(old_experience_ten_days BETWEEN 0 AND 3, 1, 0) AS old_experience_0_3,
        if(old_experience_ten_days BETWEEN 4 AND 6, 1, 0) AS old_experience_3_6,
        if(old_experience_ten_days >= 7, 1, 0) AS old_experience_6_plus
    FROM pairs SEMI JOIN closed USING (date_slice)
),

-- Each agent's classed facts in a month, whether they are on the roster or not.
volumes AS (
    SELECT
        date_slice, rieltor_id,
        count(*) AS base_deals,
        count(*) FILTER (rule_pattern) AS pattern_deals,
        count(*) FILTER (rule_strict) AS strict_deals,
        min(deal_date)::DATE AS first_deal_day,
        list(DISTINCT property_class) AS dealt_in
    FROM base_facts
    WHERE classed
    GROUP BY ALL
),

-- Sales roster rows with their agent's volume that month.
seats AS (
    SELECT
        a.*, first_deal_day, dealt_in,
        base_deals IS NOT NULL AS active,
        coalesce(base_deals, 0) AS volume,
        coalesce(pattern_deals, 0) AS pattern_volume,
        coalesce(strict_deals, 0) AS strict_volume
    FROM sales_agents AS a LEFT JOIN volumes USING (date_slice, rieltor_id)
),

agent_months AS (
    SELECT date_slice, rieltor_id, active, volume, min(city_name) AS home_city
    FROM seats
    GROUP BY ALL
),

tenure_cases AS (
    SELECT 'recorded' AS measure, experience_ten_days AS tenure, date_slice, rieltor_id, volume
    FROM seats WHERE experience_ten_days >= 0
    UNION
    SELECT 'computed', old_experience_ten_days, date_slice, rieltor_id, volume
    FROM seats WHERE old_experience_ten_days >= 0
),

slices AS (
    SELECT DISTINCT
        date_slice, city_name, hrm_id, hrm_name, hsd_id, hsd_name, msd_id, msd_name,
        rieltor_id, rieltor_name,
        'country_house' IN dealt_in AS country_house,
        'secondary_apartment' IN dealt_in AS secondary_apartment,
        'commercial' IN dealt_in AS commercial,
        'new_building' IN dealt_in AS new_building,
        'other_income' IN dealt_in AS other_income,
        experience_ten_days, old_experience_ten_days,
        short_experience AS experience, short_old_experience AS old_experience
    FROM seats
    WHERE active
),

-- The closed month's three extracts.
city_grids AS (
    SELECT
        kind, city_name,
        nullif(count(DISTINCT rieltor_id) FILTER (short_experience = '0_3'), 0) AS experience_0_3,
        nullif(count(DISTINCT rieltor_id) FILTER (short_experience = '3_6'), 0) AS experience_3_6,
        nullif(count(DISTINCT rieltor_id) FILTER (short_experience = '6_plus'), 0)
            AS experience_6_plus,
        count(DISTINCT (rieltor_id, experience)) AS sum,
        date_slice
    FROM (
        SELECT 'roster' AS kind, * FROM seats
        UNION ALL
        SELECT 'deals', * FROM seats WHERE active
        UNION ALL
        SELECT 'deposits', * FROM seats SEMI JOIN counted_deposits USING (date_slice, rieltor_id)
    ) SEMI JOIN closed USING (date_slice)
    WHERE experience IS NOT NULL
    GROUP BY ALL
),

-- The date texts of the old system's exports that can be read.
readable_dates AS (
    SELECT written, try_strptime(trim(written, ' '), ['%Y-%m-%d', '%d.%m.%Y'])::DATE AS day
    FROM (
        SELECT date_deal_fin AS written FROM legacy_deals
        UNION
        SELECT date_deposit FROM legacy_deposits
    )
    WHERE regexp_full_match(trim(written, ' '), '\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}')
      AND day >= DATE '0001-01-01'
),

archive_texts AS (
    SELECT *, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS content FROM extract_lines
),

archive_lines AS (
    SELECT
        file_id, body.line_no, body.uploaded_at,
        CASE header.content
            WHEN 'city_name,experience_0_3,experience_3_6,experience_6_plus,sum,date_slice'
                THEN 'roster'
            WHEN 'city_name,experience_0_3,experience_3_6,experience_6_plus,sum,date_deal'
                THEN 'deals'
            WHEN 'city_name,experience_0_3,experience_3_6,experience_6_plus,sum,date_deposit'
                THEN 'deposits'
        END AS kind,
        cells[1] AS city_name,
        try_cast(cells[2] AS BIGINT) AS experience_0_3,
        try_cast(cells[3] AS BIGINT) AS experience_3_6,
        try_cast(cells[4] AS BIGINT) AS experience_6_plus,
        try_cast(cells[5] AS BIGINT) AS sum,
        try_cast(cells[6] AS DATE) AS date_slice,
        CASE
            WHEN kind IS NULL THEN 'bad_header'
            WHEN array_to_string(raw_cells, ',') <> body.content OR len(cells) <> 6 OR cells[1] = ''
                THEN 'bad_shape'
            WHEN NOT regexp_full_match(array_to_string(cells[2:5], ';'), '(\d{0,9};){3}\d{1,9}')
                THEN 'bad_number'
            WHEN NOT regexp_full_match(cells[6], '\d{4}-(0[1-9]|1[0-2])-01') OR cells[6] < '0001'
                THEN 'bad_date'
            WHEN list_sum([0, experience_0_3, experience_3_6, experience_6_plus]) <> sum
                THEN 'bad_sum'
            ELSE 'ok'
        END AS verdict
    FROM (
        SELECT
            *,
            regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_cells,
            [if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell) FOR cell IN raw_cells] AS cells
        FROM archive_texts
        WHERE line_no > 1
    ) AS body
    LEFT JOIN (SELECT * FROM archive_texts WHERE line_no = 1) AS header USING (file_id)
),

-- The last uploaded sound line for each kind, month and city.
archive_winners AS (
    SELECT
        kind, date_slice, city_name, file_id, sum,
        coalesce(COLUMNS('^experience_.*'), 0) AS '\0',
        count(DISTINCT file_id) OVER (PARTITION BY kind, date_slice, city_name) AS upload_count
    FROM archive_lines
    WHERE verdict = 'ok'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY kind, date_slice, city_name
        ORDER BY uploaded_at DESC, file_id DESC, line_no DESC
    )
)
