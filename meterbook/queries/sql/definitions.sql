-- The terms that all statements share. Times are turned into plain UTC, whatever the connection's zone.
WITH
parent_kinds(kind, parent_kind) AS (
    VALUES ('user', 'user_group'), ('organization', 'user_group'), ('vm', 'user'),
           ('vdc', 'organization'), ('catalog', 'organization'), ('network', 'vdc'), ('gateway', 'vdc'),
           ('media', 'catalog'), ('template', 'catalog')
),
terms AS (
    SELECT product_id, product_name, server_type, billing_code, org_type,
           coalesce(taxable IN ('on', '1'), false) AS taxable,
           CASE WHEN regexp_full_match(due_days, '[0-9]{1,4}') THEN due_days::INT END AS due_days,
           CASE WHEN regexp_full_match(suspend_days, '[0-9]{1,4}') THEN suspend_days::INT END AS suspend_days,
           CASE WHEN regexp_full_match(terminate_days, '[0-9]{1,4}') THEN terminate_days::INT END AS terminate_days,
           CASE WHEN regexp_full_match(trial_days, '[0-9]{1,4}') THEN trial_days::INT END AS trial_days,
           CASE WHEN json_type(TRY_CAST(settings_json AS JSON)) = 'OBJECT' THEN settings_json::JSON END AS settings
    FROM products
),
stored_entries AS (
    SELECT product_id, e.key AS server_key, e.value AS entry
    FROM terms, json_each(settings) e
    WHERE server_type = 'cloud'
),
typed_services AS (
    SELECT * REPLACE (
        coalesce(override_suspend IN ('on', '1'), false) AS override_suspend,
        CASE WHEN regexp_full_match(override_until, '\d{4}-\d\d-\d\d')
             THEN TRY_CAST(override_until AS DATE) END AS override_until,
        CASE WHEN regexp_full_match(next_due_date, '\d{4}-\d\d-\d\d')
             THEN TRY_CAST(next_due_date AS DATE) END AS next_due_date)
    FROM services
),
events AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM module_events
),
actions AS (
    SELECT *, CASE kind WHEN 'suspend' THEN 'Suspended' WHEN 'unsuspend' THEN 'Active' ELSE 'Terminated' END AS status
    FROM events
    WHERE kind IN ('suspend', 'unsuspend', 'terminate') AND service_id IS NOT NULL
),
records AS (
    SELECT *,
           time_bucket(INTERVAL 1 HOUR, stat_time, INTERVAL 10 MINUTE) AS window_start,
           stat_time >= '2024-01-01 00:30' AND stat_time < '2024-02-01 00:30' AS in_january,
           coalesce(CASE WHEN ends_with(metric, '_cost') THEN amount
                         WHEN ends_with(metric, '_discount_due_to_free') THEN -amount END, 0) AS net
    FROM (
        SELECT DISTINCT * REPLACE (
            make_timestamp(epoch_us(stat_time)) AS stat_time, make_timestamp(epoch_us(stored_at)) AS stored_at)
        FROM usage_records)
),
accounts AS (
    SELECT l.* REPLACE (make_timestamp(epoch_us(l.last_check)) AS last_check),
           s.status, s.product_id, s.reg_date, s.field_values, p.product_name, p.due_days, p.trial_days,
           coalesce(p.org_type = '1', false) AS is_single,
           c.rate, c.money_prefix, c.credit, c.currency_code, c.country_code,
           u.parent_id AS user_group_id,
           (SELECT arg_max(object_id, seq) FROM cloud_objects o
            WHERE o.kind = 'organization' AND o.server_id = l.server_id AND o.parent_id = u.parent_id) AS org_id,
           coalesce(p.taxable, false) AND NOT coalesce(c.tax_exempt IN ('on', '1'), false) AS taxed,
           coalesce((
               SELECT t.tax_rate FROM tax_rules t
               WHERE t.tax_level = 1 AND t.country_code = c.country_code
                 AND (coalesce(t.state_code, '') = '' OR t.state_code = c.state_code)
               ORDER BY coalesce(t.state_code, '') = '', t.rule_id LIMIT 1), 0)::DECIMAL(10,3) AS local_tax_rate
    FROM account_links l
    JOIN services s ON s.service_id = l.service_id AND s.client_id = l.client_id AND s.server_id = l.server_id
    LEFT JOIN terms p ON p.product_id = s.product_id AND p.server_type = 'cloud'
    LEFT JOIN billing_clients c ON c.client_id = l.client_id
    LEFT JOIN cloud_objects u
        ON u.kind = 'user' AND u.server_id = l.server_id AND u.object_id = l.cloud_user_id AND u.parent_id > 0
),
main_accounts AS (
    SELECT * FROM accounts QUALIFY row_number() OVER (PARTITION BY service_id ORDER BY link_id) = 1
),
billable AS (
    SELECT *,
           CASE WHEN taxed THEN local_tax_rate END AS tax_rate,
           coalesce(date_trunc('hour', last_check) - INTERVAL 50 MINUTE, '2024-01-01 00:10') AS first_window
    FROM accounts
    WHERE status IN ('Active', 'Suspended')
),
pools_of AS (
    SELECT link_id, a.server_id, v.object_id AS vdc_id, v.label
    FROM accounts a
    JOIN cloud_objects v ON v.kind = 'vdc' AND v.server_id = a.server_id AND v.parent_id = a.org_id
    WHERE NOT is_single
),
account_records AS (
    SELECT link_id, r.* EXCLUDE (server_id, cloud_user_id)
    FROM accounts a JOIN records r ON r.server_id = a.server_id AND r.cloud_user_id = a.cloud_user_id
    WHERE is_single
    UNION ALL
    SELECT link_id, r.* EXCLUDE (server_id, cloud_user_id)
    FROM pools_of p JOIN records r ON r.server_id = p.server_id AND r.vdc_id = p.vdc_id
),
january_costs AS (
    SELECT *, (SELECT coalesce(sum(net), 0) FROM account_records r
               WHERE r.link_id = a.link_id AND in_january)::DECIMAL(26,12) AS cost
    FROM billable a
),
attempts AS (
    SELECT *, TRY_CAST(body AS JSON) AS doc,
           coalesce(CASE endpoint WHEN 'user_statistics' THEN json_type(doc, '$.user_stat') = 'OBJECT'
                                  WHEN 'monthly_bills' THEN json_type(doc) = 'ARRAY' END, false) AS readable
    FROM (
        SELECT DISTINCT * REPLACE (
            make_timestamp(epoch_us(period_start)) AS period_start,
            make_timestamp(epoch_us(period_end)) AS period_end,
            make_timestamp(epoch_us(fetched_at)) AS fetched_at)
        FROM api_replies)
),
answers AS (
    SELECT * FROM attempts WHERE http_code = 200
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY attempt) = 1 AND readable
),
user_figures AS (
    SELECT request_id, e.key AS metric, TRY_CAST(e.value ->> '$' AS DECIMAL(26,12)) AS figure,
           (row_number() OVER (PARTITION BY request_id ORDER BY e.id))::INT AS metric_pos
    FROM answers, json_each(doc, '$.user_stat') e
    WHERE endpoint = 'user_statistics'
      AND e.key NOT IN ('vm_stats', 'stat_time', 'user_resources_cost', 'currency_code', 'user_id')
),
user_totals AS (
    SELECT request_id,
           coalesce(CASE WHEN NOT bool_or(metric = 'total_cost') THEN 0
                         WHEN bool_or(metric = 'total_cost_with_discount')
                         THEN max(figure) FILTER (metric = 'total_cost_with_discount')
                         ELSE max(figure) FILTER (metric = 'total_cost') END, 0)::DECIMAL(26,12) AS effective_total
    FROM user_figures
    GROUP BY request_id
),
machine_costs AS (
    SELECT request_id, vm_pos, vm_id, label,
           coalesce(TRY_CAST(CASE
               WHEN NOT json_exists(vm, '$.total_cost') THEN '0'
               WHEN json_exists(vm, '$.total_cost_with_discount') THEN vm ->> '$.total_cost_with_discount'
               ELSE vm ->> '$.total_cost' END AS DECIMAL(26,12)), 0) AS cost
    FROM (
        SELECT request_id, server_id, e.key::INT + 1 AS vm_pos, e.value AS vm,
               TRY_CAST(e.value ->> '$.virtual_machine_id' AS BIGINT) AS vm_id
        FROM (FROM answers WHERE endpoint = 'user_statistics' AND json_type(doc, '$.user_stat.vm_stats') = 'ARRAY'),
             json_each(doc, '$.user_stat.vm_stats') e) m
    LEFT JOIN cloud_objects o ON kind = 'vm' AND o.server_id = m.server_id AND object_id = vm_id
),
bills AS (
    SELECT request_id, bill_pos, TRY_CAST(bill ->> '$.cost' AS DECIMAL(26,12)) AS cost,
           list_position(range(1, 13), TRY_CAST(bill ->> '$.month' AS DOUBLE))::INT AS bill_month
    FROM (
        SELECT request_id, e.key::INT + 1 AS bill_pos, e.value -> '$.billing_company_statistics_monthly_stat' AS bill
        FROM (FROM answers WHERE endpoint = 'monthly_bills'), json_each(doc) e)
    WHERE json_type(bill) = 'OBJECT'
),
january_statistics AS (
    SELECT server_id, subject_id AS cloud_user_id, max(request_id) AS request_id
    FROM answers
    WHERE endpoint = 'user_statistics' AND period_start = '2024-01-01 00:30' AND period_end = '2024-02-01 00:30'
    GROUP BY ALL
),
january_bills AS (
    SELECT server_id, subject_id AS user_group_id,
           (SELECT cost FROM bills b WHERE b.request_id = a.request_id AND bill_month = 1
            ORDER BY bill_pos LIMIT 1) AS billed
    FROM (
        SELECT server_id, subject_id, max(request_id) AS request_id FROM answers
        WHERE endpoint = 'monthly_bills' AND year(period_start) = 2024 GROUP BY ALL) a
),
january_invoices AS (
    SELECT *, CASE WHEN is_single THEN effective_total ELSE billed END AS base_amount,
           (base_amount * rate)::DECIMAL(37,17) AS amount
    FROM billable
    LEFT JOIN january_statistics USING (server_id, cloud_user_id)
    LEFT JOIN user_totals USING (request_id)
    LEFT JOIN january_bills USING (server_id, user_group_id)
    WHERE billing_type = 'postpaid' AND amount > 0
),
due_windows AS (
    SELECT link_id, server_id, cloud_user_id, window_start,
           EXISTS (FROM answers r WHERE endpoint = 'user_statistics' AND r.server_id = w.server_id
                   AND subject_id = cloud_user_id AND period_start = window_start
                   AND period_end = window_start + INTERVAL 1 HOUR) AS fetched
    FROM (
        SELECT *, unnest(generate_series(first_window, TIMESTAMP '2024-01-30 23:10', INTERVAL 1 HOUR)) AS window_start
        FROM billable WHERE billing_type = 'prepaid' AND is_single) w
),
hourly_charges AS (
    SELECT *, (coalesce(credit, 0) + sum(amount) OVER (
        PARTITION BY client_id ORDER BY cloud_user_id, server_id, window_start))::DECIMAL(38,17) AS balance
    FROM (
        SELECT link_id, window_start, service_id, client_id, cloud_user_id, server_id, credit,
               sum(net)::DECIMAL(26,12) AS cost, (-sum(net * rate))::DECIMAL(37,17) AS amount
        FROM billable JOIN account_records USING (link_id)
        WHERE billing_type = 'prepaid' AND rate IS NOT NULL AND stored_at <= '2024-01-31 01:00'
          AND window_start >= first_window AND window_start + INTERVAL 1 HOUR <= '2024-01-31 01:00'
        GROUP BY ALL HAVING sum(net) <> 0)
),
payments AS (
    SELECT i.invoice_id, s.service_id, l.server_id, l.cloud_user_id AS payer_id, s.status,
           CASE WHEN i.base_amount <> 0 THEN 'forward' ELSE 'amount_missing' END AS outcome,
           nullif(i.base_amount, 0) AS amount,
           NOT EXISTS (FROM invoice_items x JOIN invoices y USING (invoice_id)
                       WHERE x.service_id = s.service_id AND y.status = 'Unpaid') AS owes_nothing
    FROM invoices i
    JOIN invoice_items t ON t.invoice_id = i.invoice_id AND t.item_type = 'cloud'
    JOIN services s ON s.service_id = t.service_id AND s.client_id = i.client_id
    JOIN products p ON p.product_id = s.product_id AND p.server_type = 'cloud'
    JOIN account_links l ON l.client_id = s.client_id AND l.server_id = s.server_id
    WHERE i.status = 'Paid' AND i.invoice_id IN (SELECT invoice_id FROM events WHERE kind = 'invoice_paid')
    QUALIFY row_number() OVER (
        PARTITION BY i.invoice_id ORDER BY l.service_id <> s.service_id, s.service_id, l.link_id) = 1
),
deadlines AS (
    SELECT s.service_id, s.client_id, s.status, override_suspend, override_until,
           (SELECT min(due_date) FROM invoice_items t JOIN invoices i USING (invoice_id)
            WHERE t.service_id = s.service_id AND item_type = 'cloud' AND i.status = 'Unpaid') AS oldest_due,
           suspend_days, terminate_days,
           override_suspend AND coalesce(override_until > '2024-02-01', true) AS is_held,
           CASE WHEN trial_days > 0 AND s.service_id IN (SELECT service_id FROM account_links WHERE is_trial)
                THEN reg_date + trial_days END AS trial_end
    FROM typed_services s LEFT JOIN terms USING (product_id)
),
statement_requests AS (
    SELECT *, CASE WHEN NOT coalesce(start_utc < end_utc, false) THEN 'bad_range'
                   WHEN link_id IS NULL THEN 'no_account' WHEN rate IS NULL THEN 'no_rate'
                   WHEN is_single THEN 'vms' ELSE 'pools' END AS route
    FROM (
        SELECT event_id, service_id,
               CASE WHEN range_start IS NULL THEN date_trunc('minute', event_time) - INTERVAL 48 HOUR
                    WHEN regexp_full_match(range_start, '\d{4}-\d\d-\d\d \d\d:\d\d')
                    THEN try_strptime(range_start, '%Y-%m-%d %H:%M') + to_minutes(coalesce(tz_offset, 0))
               END AS start_utc,
               CASE WHEN range_end IS NULL THEN date_trunc('minute', event_time)
                    WHEN regexp_full_match(range_end, '\d{4}-\d\d-\d\d \d\d:\d\d')
                    THEN try_strptime(range_end, '%Y-%m-%d %H:%M') + to_minutes(coalesce(tz_offset, 0))
               END AS end_utc
        FROM events WHERE kind = 'statement')
    LEFT JOIN main_accounts USING (service_id)
),
teardown_requests AS (
    SELECT r.*,
           CASE WHEN link_id IS NULL THEN 'user_not_found' WHEN is_single THEN 'allowed'
                WHEN coalesce(stored_name, '') = '' THEN 'name_empty'
                WHEN g.label IS DISTINCT FROM stored_name THEN 'name_mismatch'
                WHEN org_id IS NULL THEN 'organization_missing'
                WHEN EXISTS (FROM cloud_objects o WHERE o.kind = 'organization' AND o.server_id = r.server_id
                             AND o.parent_id = user_group_id AND o.object_id <> org_id) THEN 'organization_ambiguous'
                ELSE 'allowed' END AS verdict
    FROM (
        SELECT *, trim(field_values[1], ' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(0)) AS stored_name
        FROM (SELECT DISTINCT service_id FROM actions WHERE kind = 'terminate')
        LEFT JOIN main_accounts USING (service_id)) r
    LEFT JOIN cloud_objects g ON g.kind = 'user_group' AND g.server_id = r.server_id AND g.object_id = user_group_id
),
new_orders AS (
    SELECT s.service_id, s.server_id, e.cloud_user_id, entry, email, first_name, last_name, api_version, field_values
    FROM services s
    JOIN products p ON p.product_id = s.product_id AND p.server_type = 'cloud'
    JOIN events e ON e.service_id = s.service_id AND kind = 'create'
    LEFT JOIN stored_entries n
        ON n.product_id = s.product_id AND server_key = s.server_id::VARCHAR AND json_type(entry) = 'OBJECT'
    LEFT JOIN billing_clients c ON c.client_id = s.client_id
    LEFT JOIN servers v ON v.server_id = s.server_id
    WHERE status = 'Pending'
    QUALIFY row_number() OVER (PARTITION BY s.service_id ORDER BY event_time DESC, event_id DESC) = 1
),
order_outcomes AS (
    SELECT service_id,
           CASE WHEN entry IS NULL THEN 'no_settings' WHEN cloud_user_id IS NULL THEN 'refused'
                WHEN EXISTS (FROM account_links l WHERE l.server_id = o.server_id AND l.cloud_user_id = o.cloud_user_id)
                  OR EXISTS (FROM new_orders x WHERE x.server_id = o.server_id AND x.cloud_user_id = o.cloud_user_id
                             AND x.entry IS NOT NULL AND x.service_id < o.service_id) THEN 'user_taken'
                ELSE 'created' END AS outcome
    FROM new_orders o
)
