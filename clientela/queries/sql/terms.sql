-- The terms that all statements share: how cells are read, and the lines and lists that follow.
WITH
-- Every cell of the four row tables, with plain text columns as text cells.
raw_cells AS NOT MATERIALIZED (
    SELECT 'shipment_rows' AS source, row_id, received_at,
        unnest(['ship_year', 'ship_date', 'customer_code', 'item_code', 'quantity', 'amount'])
            AS name,
        unnest([ship_year, ship_date, customer_code, item_code, quantity, amount],
            recursive := true)
    FROM shipment_rows
    UNION ALL BY NAME
    SELECT 'shipment_rows' AS source, row_id, received_at,
        unnest(['ship_type', 'customer_name', 'item_description']) AS name,
        unnest([ship_type, customer_name, item_description]) AS text
    FROM shipment_rows
    UNION ALL BY NAME
    SELECT 'order_rows' AS source, row_id, received_at,
        unnest(['order_year', 'order_no', 'order_date', 'customer_code', 'item_code', 'open_qty',
            'open_amount']) AS name,
        unnest([order_year, order_no, order_date, customer_code, item_code, open_qty, open_amount],
            recursive := true)
    FROM order_rows
    UNION ALL BY NAME
    SELECT 'order_rows' AS source, row_id, received_at,
        unnest(['customer_name', 'item_description']) AS name,
        unnest([customer_name, item_description]) AS text
    FROM order_rows
    UNION ALL BY NAME
    SELECT 'contact_rows' AS source, row_id, received_at, 'customer_code' AS name,
        unnest(customer_code)
    FROM contact_rows
    UNION ALL BY NAME
    SELECT 'contact_rows' AS source, row_id, received_at,
        unnest(['customer_name', 'email']) AS name, unnest([customer_name, email]) AS text
    FROM contact_rows
    UNION ALL BY NAME
    SELECT 'suppressed_emails' AS source, added_at AS received_at, 'email' AS name, email AS text
    FROM suppressed_emails
),
typed_cells AS NOT MATERIALIZED (
    SELECT *,
        CASE WHEN text IS NOT NULL THEN 'text' WHEN abs(num) < 1e18 THEN 'num'
            WHEN ts IS NOT NULL THEN 'ts' WHEN flag IS NOT NULL THEN 'flag' END AS held,
        regexp_replace(text, '^[\t-\r\p{Z}\x{FEFF}]+|[\t-\r\p{Z}\x{FEFF}]+$', '', 'g') AS trimmed,
        TRY_CAST(CAST(num AS VARCHAR) AS DECIMAL(24, 6)) AS six_places,
        regexp_extract(
            regexp_replace(regexp_replace(replace(text, '.', ''), ',', '.'), '[^0-9.-]', '', 'g'),
            '^-?([0-9]+[.]?[0-9]*|[.][0-9]+)'
        ) AS leading_number
    FROM raw_cells
),
dated_cells AS NOT MATERIALIZED (
    SELECT *,
        CASE held WHEN 'text' THEN trimmed
            WHEN 'num' THEN rtrim(rtrim(CAST(six_places AS VARCHAR), '0'), '.')
            WHEN 'ts' THEN strftime(ts, '%Y-%m-%d %H:%M:%S')
            WHEN 'flag' THEN CAST(flag AS VARCHAR) ELSE '' END AS key_text,
        TRY_CAST(parts.d AS INTEGER) AS written_day,
        TRY_CAST(parts.m AS INTEGER) AS written_month,
        TRY_CAST(parts.y AS INTEGER) + CASE WHEN length(parts.y) = 2 THEN 2000
            WHEN TRY_CAST(parts.y AS INTEGER) < 100 THEN 1900 ELSE 0 END AS written_year
    FROM (
        SELECT *,
            regexp_extract(trimmed, '^(\d{1,2})[/.-](\d{1,2})[/.-](\d{2,4})', ['d', 'm', 'y'])
                AS parts,
            regexp_extract(
                trimmed,
                '^(\d{4}-\d\d-\d\d)[T ](\d\d(?::[0-5]\d){0,2})(?:[.,](\d+))?'
                    || '(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?$',
                ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
            ) AS iso
        FROM typed_cells
    )
),
read_cells AS NOT MATERIALIZED (
    SELECT *, CASE WHEN year(any_moment) BETWEEN 1 AND 9999 THEN any_moment END AS moment
    FROM (
        SELECT *,
            CASE WHEN held = 'num' AND num = 0 OR held = 'flag' AND NOT flag THEN ''
                ELSE key_text END AS label_text,
            CASE held WHEN 'text' THEN TRY_CAST(leading_number AS DECIMAL(24, 6))
                WHEN 'num' THEN six_places END AS number,
            CASE WHEN held IN ('text', 'num')
                THEN TRY_CAST(regexp_extract(key_text, '^[+-]?[0-9]+') AS INTEGER)
            END AS stated_year,
            CASE
                WHEN held = 'ts' THEN ts
                WHEN held = 'num' AND num <> 0 AND abs(num) < 4e6 THEN TIMESTAMP '1899-12-30'
                    + to_microseconds(CAST(trunc(num * 86400000) AS BIGINT) * 1000)
                WHEN written_year IS NOT NULL THEN make_date(written_year, 1, 1)
                    + to_months(written_month - 1) + to_days(written_day - 1)
                WHEN regexp_full_match(trimmed, '\d{4}(-\d\d){0,2}')
                    THEN TRY_CAST(left(trimmed || '-01-01', 10) AS TIMESTAMP)
                WHEN iso.clock <> '' AND rtrim(iso.clock || iso.fraction, ':0') <= '24'
                THEN TRY_CAST(iso.day || ' ' || left(iso.clock || ':00:00', 8) AS TIMESTAMP)
                    + to_microseconds(CAST(CAST(rpad(iso.fraction, 12, '0') AS BIGINT)
                        * [3600, 60, 1][(length(iso.clock) + 1) // 3] // 1000000 AS BIGINT))
                    - to_minutes(
                    CAST(iso.sign || '0' || iso.hours AS INTEGER) * 60
                    + CAST(iso.sign || '0' || iso.minutes AS INTEGER))
            END AS any_moment
        FROM dated_cells
    )
),

-- The raw rows, read; then the sales lines and open lines among them.
shipments AS (
    SELECT *, CASE WHEN is_return THEN -amount ELSE amount END AS net_amount,
        CAST(shipped_at AS DATE) AS day
    FROM (
        SELECT row_id, received_at,
            max(moment) FILTER (name = 'ship_date') AS shipped_at,
            CAST(coalesce(max(stated_year) FILTER (name = 'ship_year'), year(shipped_at))
                AS INTEGER) AS year,
            max(key_text) FILTER (name = 'customer_code') AS customer_code,
            max(label_text) FILTER (name = 'customer_name') AS customer_name,
            max(label_text) FILTER (name = 'ship_type') AS ship_type,
            left(ship_type, 1) IN ('R', 'r') AS is_return,
            max(label_text) FILTER (name = 'item_code') AS item_code,
            max(label_text) FILTER (name = 'item_description') AS item_description,
            coalesce(max(number) FILTER (name = 'quantity'), 0) AS quantity,
            coalesce(max(number) FILTER (name = 'amount'), 0) AS amount
        FROM read_cells WHERE source = 'shipment_rows' GROUP BY row_id, received_at
    )
),
order_lines AS (
    SELECT *, concat_ws(' — ', nullif(item_code, ''), nullif(item_description, '')) AS label
    FROM (
        SELECT row_id, received_at,
            max(moment) FILTER (name = 'order_date') AS created_at,
            max(stated_year) FILTER (name = 'order_year') AS cell_year,
            CAST(coalesce(cell_year, year(created_at)) AS INTEGER) AS year,
            max(key_text) FILTER (name = 'order_no') AS order_no,
            max(key_text) FILTER (name = 'customer_code') AS customer_code,
            max(label_text) FILTER (name = 'customer_name') AS customer_name,
            max(label_text) FILTER (name = 'item_code') AS item_code,
            max(label_text) FILTER (name = 'item_description') AS item_description,
            coalesce(max(number) FILTER (name = 'open_qty'), 0) AS open_qty,
            coalesce(max(number) FILTER (name = 'open_amount'), 0) AS open_amount
        FROM read_cells WHERE source = 'order_rows' GROUP BY row_id, received_at
    )
),
sales_lines AS (SELECT * FROM shipments WHERE customer_code <> ''),
purchases AS (SELECT * FROM sales_lines WHERE NOT is_return),
open_lines AS (
    SELECT * FROM order_lines WHERE customer_code <> '' AND (open_qty > 0 OR open_amount > 0)
),

-- Prices are whole ten-thousandths of a euro, so that they can be rounded exactly.
priced_lines AS (
    SELECT *, (CAST(amount * 1000000 AS HUGEINT) * 20000 + CAST(quantity * 1000000 AS HUGEINT))
        // (CAST(quantity * 1000000 AS HUGEINT) * 2) AS price
    FROM (
        SELECT true AS is_purchase, row_id, customer_code, item_code, shipped_at AS moment,
            quantity, amount
        FROM purchases
        UNION ALL
        SELECT false, row_id, customer_code, item_code, created_at, open_qty, open_amount
        FROM open_lines
    )
    WHERE item_code <> '' AND quantity > 0 AND amount > 0
),
buyer_profiles AS (
    SELECT customer_code,
        CAST(DATE '2027-01-01' - max(day) FILTER (NOT is_return) AS INTEGER) AS recency_days,
        count(DISTINCT day) FILTER (NOT is_return) AS purchase_days,
        sum(net_amount) AS revenue
    FROM sales_lines WHERE day < DATE '2027-01-01'
    GROUP BY customer_code HAVING purchase_days > 0
),

-- Addresses and the directory.
addresses AS NOT MATERIALIZED (
    SELECT source, row_id, received_at, lower(label_text) AS email,
        regexp_full_match(email, '[^@]+@[^@]+[.][^@]+')
            AND NOT regexp_matches(email, '[\t-\r\p{Z}\x{FEFF}]') AS is_valid
    FROM read_cells WHERE name = 'email'
),
opt_outs AS (
    SELECT email, is_valid, received_at AS added_at
    FROM addresses WHERE source = 'suppressed_emails'
),
contact_entries AS (
    SELECT row_id, received_at, customer_code, customer_name, email, is_valid,
        CASE WHEN email = '' THEN 'empty' WHEN NOT is_valid THEN 'invalid'
            WHEN email IN (SELECT email FROM opt_outs) THEN 'suppressed' ELSE 'usable' END AS status
    FROM (SELECT * FROM addresses WHERE source = 'contact_rows')
    JOIN (
        SELECT row_id, max(key_text) FILTER (name = 'customer_code') AS customer_code,
            max(label_text) FILTER (name = 'customer_name') AS customer_name
        FROM read_cells WHERE source = 'contact_rows' GROUP BY row_id
    ) USING (row_id)
),
contacts AS (SELECT * FROM contact_entries WHERE customer_code <> ''),
directory AS (
    SELECT customer_code, min(row_id) AS first_row_id,
        coalesce(arg_min(customer_name, row_id) FILTER (customer_name <> ''), '') AS customer_name,
        count(DISTINCT email) FILTER (status = 'usable') AS email_count
    FROM contacts GROUP BY customer_code
),
usable_addresses AS (
    SELECT customer_code, email, min(row_id) AS address_row_id, min(received_at) AS first_seen
    FROM contacts WHERE status = 'usable' GROUP BY ALL
),

-- The three results under every year_filter: 'all', or a year as text.
sales_summaries AS (
    SELECT year_filter, customer_code, min(row_id) AS first_row_id,
        coalesce(arg_min(customer_name, row_id) FILTER (customer_name <> ''), '') AS customer_name,
        count(*) AS line_count, sum(net_amount) AS revenue, max(shipped_at) AS last_shipped_at
    FROM (SELECT *, unnest(['all', CAST(year AS VARCHAR)]) AS year_filter FROM sales_lines)
    WHERE year_filter IS NOT NULL GROUP BY year_filter, customer_code
),
backlog_summaries AS (
    SELECT * EXCLUDE (labels),
        coalesce(array_to_string(labels[1:3], ' · '), '')
            || CASE WHEN len(labels) > 3 THEN ' …' ELSE '' END AS item_preview
    FROM (
        SELECT year_filter, customer_code, min(row_id) AS first_row_id,
            coalesce(arg_min(customer_name, row_id) FILTER (customer_name <> ''), '')
                AS customer_name,
            count(DISTINCT order_no) FILTER (order_no <> '') AS open_orders,
            sum(open_amount) AS backlog,
            list(label ORDER BY row_id) FILTER (label <> '' AND row_id = label_row_id) AS labels
        FROM (
            SELECT *,
                min(row_id) OVER (PARTITION BY year_filter, customer_code, label) AS label_row_id
            FROM (SELECT *, unnest(['all', CAST(year AS VARCHAR)]) AS year_filter FROM open_lines)
        )
        WHERE year_filter IS NOT NULL GROUP BY year_filter, customer_code
    )
),
activity AS (
    SELECT year_filter, customer_code,
        s.line_count IS NOT NULL AS has_sales, b.backlog IS NOT NULL AS has_open_orders,
        s.customer_name AS sales_name, s.line_count, s.revenue, s.last_shipped_at,
        b.customer_name AS order_name, b.open_orders, b.backlog
    FROM sales_summaries AS s FULL JOIN backlog_summaries AS b USING (year_filter, customer_code)
),
mailing_lists AS (
    SELECT year_filter, email, customer_code,
        coalesce(nullif(customer_name, ''), nullif(sales_name, ''), order_name, '')
            AS customer_name,
        has_sales, has_open_orders, coalesce(revenue, 0) AS revenue, first_row_id, first_seen,
        row_number() OVER (
            PARTITION BY year_filter ORDER BY email COLLATE it, first_row_id, address_row_id
        ) AS position
    FROM activity JOIN directory USING (customer_code) JOIN usable_addresses USING (customer_code)
),

-- Decoded workbooks: the layouts, the chosen sheets, their rows and their faults.
sheet_names (kind, wanted) AS (
    VALUES ('contacts', 'RUBRICA CONTATTI'), ('sales', 'SPEDIZIONI E RESI CLIENTI DETTA'),
        ('orders', 'ORDINI CLIENTI DETTAGLIO')
),
layout_fields (kind, field, position, expected) AS (
    VALUES
        ('contacts', 'customer_code', NULL, 'CLIENTE'),
        ('contacts', 'customer_name', NULL, 'RAGIONE SOCIALE 1'),
        ('contacts', 'email', NULL, 'EMAIL'),
        ('sales', 'ship_year', 0, 'ANNO SPEDIZIONE'),
        ('sales', 'ship_type', 1, 'TIPO SPEDIZIONE'),
        ('sales', 'ship_date', 7, 'DATA SPEDIZIONE'),
        ('sales', 'customer_code', 10, 'CLIENTE'),
        ('sales', 'customer_name', 16, 'RAGIONE SOCIALE 1'),
        ('sales', 'item_code', 19, 'ARTICOLO'),
        ('sales', 'item_description', 22, NULL),
        ('sales', 'quantity', 23, 'QTA CONSEGNATA'),
        ('sales', 'amount', 25, 'IMPORTO CONSEGNATO'),
        ('orders', 'order_year', 0, 'ANNO'),
        ('orders', 'order_no', 2, 'NUM.'),
        ('orders', 'order_date', 6, 'DATA CREAZIONE'),
        ('orders', 'customer_code', 7, 'CLIENTE'),
        ('orders', 'customer_name', 12, 'CLIENTE'),
        ('orders', 'item_code', 13, 'ARTICOLO'),
        ('orders', 'item_description', 20, NULL),
        ('orders', 'open_qty', 24, 'QTA INEVASA'),
        ('orders', 'open_amount', 25, 'IMPORTO INEVASO')
),
chosen_sheets AS (
    SELECT path, kind, sheet, sheet_index, if(sheet = wanted, 'exact', 'loose') AS matched
    FROM sheet_rows JOIN sheet_names USING (kind)
    WHERE wanted
        = upper(regexp_replace(sheet, '^[\t-\r\p{Z}\x{FEFF}]+|[\t-\r\p{Z}\x{FEFF}]+$', '', 'g'))
    QUALIFY row_number() OVER (PARTITION BY path, kind ORDER BY matched, sheet_index, sheet) = 1
),
filled_rows AS (
    SELECT path, kind, row_id, row_index, cells,
        row_number() OVER (PARTITION BY path, kind ORDER BY row_index, row_id) = 1 AS is_header
    FROM sheet_rows JOIN chosen_sheets USING (path, kind, sheet, sheet_index)
    WHERE len(list_filter(cells, lambda c:
        c.text IS NOT NULL OR abs(c.num) < 1e18 OR c.ts IS NOT NULL OR c.flag IS NOT NULL)) > 0
),
header_cells AS (
    SELECT path, kind, position, cell.text,
        coalesce(
            cell.text,
            rtrim(rtrim(TRY_CAST(cell.num::VARCHAR AS DECIMAL(24, 6))::VARCHAR, '0'), '.'),
            strftime(cell.ts, '%Y-%m-%d %H:%M:%S'), CAST(cell.flag AS VARCHAR), ''
        ) AS found,
        CASE WHEN cell.text IS NULL AND (cell.num = 0 OR found = 'false') THEN '' ELSE
            upper(regexp_replace(found, '^[\t-\r\p{Z}\x{FEFF}]+|[\t-\r\p{Z}\x{FEFF}]+$', '', 'g'))
        END AS heading
    FROM (
        SELECT path, kind, unnest(cells) AS cell, unnest(range(len(cells))) AS position
        FROM filled_rows WHERE is_header
    )
),
header_mismatches AS (
    SELECT path, kind, position, expected, coalesce(found, '') AS found
    FROM chosen_sheets JOIN layout_fields USING (kind)
    LEFT JOIN header_cells USING (path, kind, position)
    WHERE kind <> 'contacts' AND coalesce(heading, '') <> expected
    UNION ALL
    SELECT path, kind, position, expected, ''
    FROM chosen_sheets JOIN layout_fields USING (kind)
    ANTI JOIN (SELECT path, kind, text AS expected FROM header_cells) USING (path, kind, expected)
    WHERE kind = 'contacts'
),
checked_sheets AS (
    SELECT path, kind, coalesce(data_rows, 0) AS data_rows,
        CASE WHEN counted.data_rows IS NULL OR kind = 'contacts' AND counted.data_rows = 0
                THEN 'no_rows'
            WHEN mismatches IS NULL THEN 'none'
            WHEN kind = 'contacts' THEN 'missing_columns' ELSE 'wrong_headers' END AS fault
    FROM chosen_sheets
    LEFT JOIN (SELECT path, kind, count(*) - 1 AS data_rows FROM filled_rows GROUP BY ALL)
        AS counted USING (path, kind)
    LEFT JOIN (SELECT path, kind, count(*) AS mismatches FROM header_mismatches GROUP BY ALL)
        USING (path, kind)
),
field_cells AS (
    SELECT row_id, field, path, kind, row_index, cells[coalesce(position, found_at) + 1] AS cell
    FROM filled_rows JOIN checked_sheets USING (path, kind) JOIN layout_fields USING (kind)
    LEFT JOIN (
        SELECT path, kind, text AS expected, min(position) AS found_at
        FROM header_cells GROUP BY ALL
    ) USING (path, kind, expected)
    WHERE fault = 'none' AND NOT is_header
)
