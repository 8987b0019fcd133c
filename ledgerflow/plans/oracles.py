"""Expected-result SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each constant is a plain-SQL statement of one job's result over the stored tables,
registered as views under their table names. They share text fragments for UTF-8
repair, strict number parsing and vertex ids, so every statement applies the same
rules as the Spark jobs without any Spark code. Jobs whose result is iterative
(PageRank, components, cores), approximate or learned have no statement here.
"""

from __future__ import annotations


# UTF-8 repair: one U+FFFD per maximal invalid subsequence. The hex form of the bytes
# is cut into units (a valid sequence, or an invalid prefix/byte); invalid units are
# marked, replaced by EF BF BD, and the marks removed.
_VALID = ("[0-7][0-9A-F]|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]|E0[AB][0-9A-F][89AB][0-9A-F]"
          "|E[1-9ABCEF][89AB][0-9A-F][89AB][0-9A-F]|ED[89][0-9A-F][89AB][0-9A-F]"
          "|F0[9AB][0-9A-F](?:[89AB][0-9A-F]){2}|F[1-3](?:[89AB][0-9A-F]){3}"
          "|F48[0-9A-F](?:[89AB][0-9A-F]){2}")
_INVALID = ("E0[AB][0-9A-F]|E[1-9ABCEF][89AB][0-9A-F]|ED[89][0-9A-F]"
            "|F0[9AB][0-9A-F](?:[89AB][0-9A-F])?|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
            "|F48[0-9A-F](?:[89AB][0-9A-F])?|[0-9A-F]{2}")


def utf8(x: str) -> str:
    marked = f"regexp_replace(hex({x}), '({_VALID})|({_INVALID})', 'V\\1I\\2', 'g')"
    fixed = f"regexp_replace(regexp_replace({marked}, 'VI[0-9A-F]+', 'EFBFBD', 'g'), '[VI]', '', 'g')"
    return f"decode(unhex({fixed}))"


def vid(s: str) -> str:
    """Vertex id: code units of the key as a base-131 number modulo 2^37."""
    return (f"list_reduce(list_prepend(0::BIGINT, list_transform(range(1, length({s}) + 1), "
            f"lambda i: unicode(({s})[i])::BIGINT)), lambda h, u: (h * 131 + u) & 137438953471)")


def int32(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END)"


def int64(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END)"


def amount(f: str) -> str:
    wide = (f"round(TRY_CAST(regexp_extract({f}, '^[+-]?[0-9]+') || '.' || "
            f"left(regexp_extract({f}, '\\.([0-9]+)$', 1) || '000', 3) AS DECIMAL(38,3)), 2)")
    return (f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+(\\.[0-9]+)?') AND abs({wide}) <= 9999999999999999.99 "
            f"THEN CAST({wide} AS DECIMAL(18,2)) END)")


def amount_double(f: str) -> str:
    return f"(CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({f} AS DOUBLE) END)"


def _messages(table: str, name: str) -> str:
    return (f"{name} AS (SELECT topic, \"partition\", \"offset\", any_value(timestamp) AS ts, "
            f"any_value(key) AS key, any_value(value) AS value, count(*) AS copies "
            f"FROM {table} GROUP BY topic, \"partition\", \"offset\")")


# Distinct transfer messages, parsed: tp (all), tr (valid transfers), te (graph edges).
TRANSFER_CTES = (
    "WITH " + _messages("transfer_msgs", "tm") + ",\n"
    f"tl AS (SELECT topic, \"partition\", \"offset\", ts, coalesce({utf8('value')}, '') AS v FROM tm),\n"
    "tf AS (SELECT *, string_split(v, chr(1)) AS f FROM tl),\n"
    f"tp AS (SELECT topic, \"partition\", \"offset\", ts, v, len(f) AS nf, f[1] AS src_key, f[2] AS dst_key, "
    f"{amount('f[3]')} AS amount, {int32('f[4]')} AS weight FROM tf),\n"
    "tr AS (SELECT * FROM tp WHERE nf >= 4 AND amount IS NOT NULL AND weight IS NOT NULL),\n"
    "te AS (SELECT * FROM tp WHERE nf >= 4 AND weight IS NOT NULL)")

DEGREE_CTES = (
    f"ends AS (SELECT {vid('src_key')} AS id, 1 AS o, 0 AS i FROM te "
    f"UNION ALL SELECT {vid('dst_key')} AS id, 0 AS o, 1 AS i FROM te),\n"
    "deg AS (SELECT id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree, "
    "(sum(o) + sum(i))::BIGINT AS degree FROM ends GROUP BY id)")


def summary_of(deg: str) -> str:
    def top(col: str, id_name: str, deg_name: str) -> str:
        return (f"(SELECT id FROM {deg} WHERE {col} > 0 ORDER BY {col} DESC, id LIMIT 1) AS {id_name}, "
                f"(SELECT max({col}) FROM {deg} WHERE {col} > 0)::BIGINT AS {deg_name}")
    return (f"SELECT (SELECT count(*) FROM {deg})::BIGINT AS num_vertices, "
            f"(SELECT coalesce(sum(out_degree), 0) FROM {deg})::BIGINT AS num_edges, "
            + top("out_degree", "max_out_id", "max_out_degree") + ", "
            + top("in_degree", "max_in_id", "max_in_degree") + ", "
            + top("degree", "max_id", "max_degree"))


TRANSFER_GRAPH_SUMMARY_SQL = TRANSFER_CTES + ",\n" + DEGREE_CTES + "\n" + summary_of("deg")

SEEDED_GRAPH_SUMMARY_SQL = (
    TRANSFER_CTES + ",\n" + DEGREE_CTES + ",\n"
    "sdeg AS (SELECT id, sum(out_degree)::BIGINT AS out_degree, sum(in_degree)::BIGINT AS in_degree, "
    "(sum(out_degree) + sum(in_degree))::BIGINT AS degree FROM "
    "(SELECT id, out_degree, in_degree FROM deg UNION ALL SELECT 0, 1, 1) GROUP BY id)\n"
    + summary_of("sdeg"))

EVENTS_TRANSFER_GRAPH_SUMMARY_SQL = (
    "WITH te AS (SELECT md5(CAST(user_id AS VARCHAR)) AS src_key, "
    "md5(CAST(json_extract(props, '$.k') AS VARCHAR)) AS dst_key FROM events "
    "WHERE user_id IS NOT NULL AND json_extract(props, '$.k') IS NOT NULL),\n"
    + DEGREE_CTES + "\n" + summary_of("deg"))

OUT_DEGREES_SQL = TRANSFER_CTES + ",\n" + DEGREE_CTES + "\nSELECT id, out_degree FROM deg WHERE out_degree > 0"
IN_DEGREES_SQL = TRANSFER_CTES + ",\n" + DEGREE_CTES + "\nSELECT id, in_degree FROM deg WHERE in_degree > 0"
DEGREES_SQL = TRANSFER_CTES + ",\n" + DEGREE_CTES + "\nSELECT id, out_degree, in_degree, degree FROM deg"
DEGREE_DISTRIBUTION_SQL = (
    TRANSFER_CTES + ",\n" + DEGREE_CTES + "\n"
    "SELECT degree, count(*)::BIGINT AS vertices, "
    "CAST(degree * count(*) AS DOUBLE) / (SELECT sum(degree) FROM deg) AS edges_share FROM deg GROUP BY degree")
WEIGHTED_DEGREES_SQL = (
    TRANSFER_CTES + ",\n"
    f"w AS (SELECT {vid('src_key')} AS id, weight AS o, 0 AS i FROM te "
    f"UNION ALL SELECT {vid('dst_key')} AS id, 0 AS o, weight AS i FROM te)\n"
    "SELECT id, sum(o)::BIGINT AS out_weight, sum(i)::BIGINT AS in_weight FROM w GROUP BY id")

TRANSFER_GRAPH_VERTICES_SQL = (
    TRANSFER_CTES + ",\n"
    "k AS (SELECT DISTINCT key FROM (SELECT src_key AS key FROM te UNION ALL SELECT dst_key FROM te))\n"
    f"SELECT {vid('key')} AS id, min(key) AS key, count(*)::BIGINT AS key_count FROM k GROUP BY 1")

_KEYS2 = ("k2 AS (SELECT src_key AS key FROM tf2 UNION ALL SELECT dst_key FROM tf2)")
_TF2 = ("tf2 AS (SELECT f[1] AS src_key, f[2] AS dst_key FROM tf WHERE len(f) >= 2)")

ACCOUNT_IDS_SQL = (TRANSFER_CTES + ",\n" + _TF2 + ",\n" + _KEYS2 + "\n"
                   f"SELECT DISTINCT key, {vid('key')} AS id FROM k2")

HASH_COLLISIONS_SQL = (
    TRANSFER_CTES + ",\n" + _TF2 + ",\n" + _KEYS2 + ",\n"
    "ak AS (SELECT DISTINCT key FROM (SELECT key FROM k2 UNION ALL SELECT account_key FROM account_directory) "
    "WHERE key IS NOT NULL)\n"
    f"SELECT {vid('key')} AS id, list_sort(list(key)) AS keys, count(*)::INTEGER AS n_keys FROM ak "
    "GROUP BY 1 HAVING count(*) > 1")

DECODE_MESSAGES_SQL = (
    "WITH " + _messages("transfer_msgs", "tm") + "\n"
    f"SELECT topic, \"partition\", \"offset\", ts, {utf8('key')} AS key, {utf8('value')} AS value FROM tm")

PARSE_TRANSFER_LINES_SQL = (
    TRANSFER_CTES + "\nSELECT topic, \"partition\", \"offset\", src_key, dst_key, amount, weight FROM tr")

QUARANTINE_TRANSFER_LINES_SQL = (
    TRANSFER_CTES + "\nSELECT topic, \"partition\", \"offset\", v AS value, "
    "CASE WHEN nf < 4 THEN 'fields' WHEN amount IS NULL THEN 'amount' ELSE 'count' END AS reason "
    "FROM tp WHERE nf < 4 OR amount IS NULL OR weight IS NULL")

# ---------------------------------------------------------------- edge lines

EDGE_CTES = (
    "WITH el AS (SELECT line_id, received, line, string_split(line, chr(9)) AS f FROM edge_lines),\n"
    f"ep AS (SELECT line_id, received, line, len(f) AS nf, {int64('f[1]')} AS src, {int64('f[2]')} AS dst, "
    f"{int32('f[3]')} AS weight FROM el),\n"
    "ee AS (SELECT * FROM ep WHERE nf >= 3 AND src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL)")

GRAPH_SIZE_SQL = (
    EDGE_CTES + "\nSELECT (SELECT count(DISTINCT id) FROM (SELECT vertex_id AS id FROM people "
    "UNION ALL SELECT src FROM ee UNION ALL SELECT dst FROM ee))::BIGINT AS num_vertices, "
    "(SELECT count(*) FROM ee)::BIGINT AS num_edges")

_EDGE_DEG = (",\nends AS (SELECT src AS id, 1 AS o, 0 AS i FROM ee UNION ALL SELECT dst, 0, 1 FROM ee),\n"
             "deg AS (SELECT id, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree, "
             "(sum(o) + sum(i))::BIGINT AS degree FROM ends GROUP BY id)")

MAX_DEGREE_VERTICES_SQL = (
    EDGE_CTES + _EDGE_DEG + "\n"
    "SELECT * FROM (SELECT 'out' AS direction, id, out_degree AS degree FROM deg ORDER BY out_degree DESC, id LIMIT 1) "
    "UNION ALL SELECT * FROM (SELECT 'in', id, in_degree FROM deg ORDER BY in_degree DESC, id LIMIT 1) "
    "UNION ALL SELECT * FROM (SELECT 'total', id, degree FROM deg ORDER BY degree DESC, id LIMIT 1)")

PEOPLE_GRAPH_EXPORT_SQL = (
    EDGE_CTES + _EDGE_DEG + ",\n"
    "pv AS (SELECT vertex_id AS id, arg_min((name, age), (name IS NOT NULL, name, age IS NOT NULL, age)) AS a "
    "FROM people GROUP BY vertex_id),\n"
    "ids AS (SELECT id FROM pv UNION SELECT id FROM deg)\n"
    "SELECT ids.id, pv.a[1] AS name, pv.a[2] AS age, coalesce(out_degree, 0)::BIGINT AS out_degree, "
    "coalesce(in_degree, 0)::BIGINT AS in_degree FROM ids LEFT JOIN pv USING (id) LEFT JOIN deg USING (id)")

EDGE_REPORT_TEXT_SQL = (
    EDGE_CTES + "\nSELECT line_id, 'srcId: ' || src || ' dstId: ' || dst || ' attr: ' || weight AS report FROM ee")

QUARANTINE_EDGE_LINES_SQL = (
    EDGE_CTES + "\nSELECT line_id, line, CASE WHEN nf < 3 THEN 'fields' WHEN src IS NULL THEN 'src' "
    "WHEN dst IS NULL THEN 'dst' ELSE 'weight' END AS reason FROM ep "
    "WHERE nf < 3 OR src IS NULL OR dst IS NULL OR weight IS NULL")

EDGE_LOG_LENGTHS_SQL = (
    EDGE_CTES + ",\n"
    "b AS (SELECT (floor(epoch_us(received) / 2000000) * 2000000 + 2000000)::BIGINT AS e, count(*) AS n "
    "FROM ee GROUP BY 1)\n"
    "SELECT make_timestamptz(e) AS batch_end, n::BIGINT AS batch_edges, "
    "(sum(n) OVER (ORDER BY e))::BIGINT AS log_length FROM b")

EDGE_LOG_STREAM_SQL = EDGE_CTES + "\nSELECT line_id, src, dst, weight FROM ee"

# ---------------------------------------------------------------- keyed totals

TOP_PAYERS_BY_AMOUNT_SQL = (
    TRANSFER_CTES + ",\n"
    "p AS (SELECT src_key AS payer_key, sum(amount) AS total_amount, count(*) AS transfers FROM tr GROUP BY 1)\n"
    "SELECT (row_number() OVER (ORDER BY total_amount DESC, payer_key))::INTEGER AS rank, payer_key, "
    "CAST(total_amount AS DECIMAL(28,2)) AS total_amount, transfers::BIGINT AS transfers "
    "FROM p ORDER BY total_amount DESC, payer_key LIMIT 10")

PAIR_FLOWS_SQL = (
    TRANSFER_CTES + "\nSELECT src_key AS payer_key, dst_key AS payee_key, count(*)::BIGINT AS transfers, "
    "CAST(sum(amount) AS DECIMAL(28,2)) AS amount, sum(weight)::BIGINT AS weight FROM tr GROUP BY 1, 2")

SELF_TRANSFER_REPORT_SQL = (
    TRANSFER_CTES + "\nSELECT src_key AS account_key, count(*)::BIGINT AS transfers, "
    "CAST(sum(amount) AS DECIMAL(28,2)) AS amount, min(ts) AS first_ts, max(ts) AS last_ts "
    "FROM tr WHERE src_key = dst_key GROUP BY 1")

TOP_COUNTERPARTIES_SQL = (
    TRANSFER_CTES + ",\n"
    "p AS (SELECT src_key AS payer_key, dst_key AS payee_key, sum(amount) AS amount FROM tr GROUP BY 1, 2),\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY payer_key ORDER BY amount DESC, payee_key) AS rank FROM p)\n"
    "SELECT payer_key, rank::INTEGER AS rank, payee_key, CAST(amount AS DECIMAL(28,2)) AS amount "
    "FROM r WHERE rank <= 3")

DAILY_ACCOUNT_FLOWS_SQL = (
    TRANSFER_CTES + ",\n"
    "legs AS (SELECT src_key AS account_key, CAST(floor(epoch_us(ts) / 86400000000) AS BIGINT) AS d, "
    "amount AS s, 0 AS r FROM tr UNION ALL SELECT dst_key, CAST(floor(epoch_us(ts) / 86400000000) AS BIGINT), "
    "0, amount FROM tr),\n"
    "g AS (SELECT account_key, d, sum(s) AS sent, sum(r) AS received FROM legs GROUP BY 1, 2)\n"
    "SELECT account_key, (DATE '1970-01-01' + CAST(d AS INTEGER)) AS day, "
    "CAST(sent AS DECIMAL(28,2)) AS sent, CAST(received AS DECIMAL(28,2)) AS received, "
    "CAST(sum(received - sent) OVER (PARTITION BY account_key ORDER BY d) AS DECIMAL(28,2)) AS net_to_date FROM g")

PAYER_AMOUNT_STATS_SQL = (
    TRANSFER_CTES + "\nSELECT src_key AS payer_key, count(*)::BIGINT AS transfers, min(amount) AS min_amount, "
    "max(amount) AS max_amount, CAST(avg(amount) AS DOUBLE) AS mean_amount, "
    "stddev_samp(CAST(amount AS DOUBLE)) AS stddev_amount FROM tr GROUP BY 1")

TRANSFER_AMOUNT_ZSCORES_SQL = (
    TRANSFER_CTES + ",\n"
    "s AS (SELECT src_key, CAST(avg(amount) AS DOUBLE) AS m, stddev_pop(CAST(amount AS DOUBLE)) AS sd "
    "FROM tr GROUP BY 1)\n"
    "SELECT topic, \"partition\", \"offset\", tr.src_key AS payer_key, amount, "
    "CASE WHEN sd <> 0 THEN (CAST(amount AS DOUBLE) - m) / sd END AS z FROM tr JOIN s USING (src_key)")

PAYER_SLIDING_COUNTS_SQL = (
    TRANSFER_CTES + ",\n"
    "p AS (SELECT src_key, CAST(floor(epoch_us(ts) / 600000000) AS BIGINT) AS pane, count(*) AS n, "
    "sum(amount) AS a FROM tr GROUP BY 1, 2),\n"
    "x AS (SELECT src_key, (pane + k) * 600000000 AS e, n, a FROM p, range(1, 7) t(k))\n"
    "SELECT src_key AS payer_key, make_timestamptz(e) AS window_end, sum(n)::BIGINT AS transfers, "
    "CAST(sum(a) AS DECIMAL(28,2)) AS amount FROM x GROUP BY 1, 2")

_PAYER_ID_TOTALS = (
    TRANSFER_CTES + ",\n"
    "pk AS (SELECT src_key, sum(amount) AS a, sum(weight) AS w FROM tr GROUP BY 1),\n"
    f"pid AS (SELECT {vid('src_key')} AS id, sum(a) AS total_amount, sum(w) AS total_weight FROM pk GROUP BY 1)")

RUNNING_TRANSFER_TOTALS_SQL = (
    _PAYER_ID_TOTALS + "\nSELECT id, CAST(total_amount AS DECIMAL(28,2)) AS total_amount, "
    "total_weight::BIGINT AS total_weight FROM pid")

PUBLISH_RUNNING_TOTALS_SQL = (
    _PAYER_ID_TOTALS + "\nSELECT CAST(id AS VARCHAR) AS key, "
    "CAST(CAST(total_amount AS DECIMAL(28,2)) AS VARCHAR) || chr(1) || CAST(total_weight AS VARCHAR) AS value "
    "FROM pid")

RUNNING_TRANSFER_COUNTS_SQL = (
    TRANSFER_CTES + ",\n"
    "pk AS (SELECT src_key, count(*) AS n FROM te GROUP BY 1)\n"
    f"SELECT {vid('src_key')} AS id, sum(n)::BIGINT AS transfers FROM pk GROUP BY 1")

RUNNING_AMOUNT_SUMS_DOUBLE_SQL = (
    TRANSFER_CTES + ",\n"
    f"d AS (SELECT f[1] AS src_key, {amount_double('f[3]')} AS a FROM tf WHERE len(f) >= 3)\n"
    f"SELECT {vid('src_key')} AS id, sum(a) AS amount_sum FROM d WHERE a IS NOT NULL GROUP BY 1")

PAYER_HOURLY_TOTALS_SQL = (
    TRANSFER_CTES + "\nSELECT src_key AS payer_key, "
    "make_timestamptz(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS window_start, "
    "count(*)::BIGINT AS transfers, CAST(sum(amount) AS DECIMAL(28,2)) AS amount FROM tr GROUP BY 1, 2")

RESUMABLE_TRANSFER_INGEST_SQL = (
    TRANSFER_CTES + "\nSELECT topic, \"partition\", \"offset\", ts, src_key, dst_key, amount, weight FROM tr")

TRANSFER_GRAPH_EDGES_SQL = (
    TRANSFER_CTES + f"\nSELECT topic, \"partition\", \"offset\", {vid('src_key')} AS src, "
    f"{vid('dst_key')} AS dst, weight FROM te")

_LATEST_DIRECTORY = (
    "ad AS (SELECT lower(trim(account_key, ' ')) AS account_key, holder, opened, status, updated_at "
    "FROM account_directory),\n"
    "lat AS (SELECT account_key, arg_max((holder, opened, status, updated_at), (updated_at, holder IS NOT NULL, holder, "
    "opened IS NOT NULL, opened, status IS NOT NULL, status)) AS w, "
    "count(DISTINCT updated_at) AS versions FROM ad GROUP BY 1)")

ACCOUNT_DIRECTORY_LATEST_SQL = (
    "WITH " + _LATEST_DIRECTORY + "\n"
    "SELECT account_key, w[1] AS holder, w[2] AS opened, w[3] AS status, w[4] AS updated_at, "
    "versions::BIGINT AS versions FROM lat")

PAYER_TOTALS_WITH_HOLDER_SQL = (
    TRANSFER_CTES + ",\n" + _LATEST_DIRECTORY + ",\n"
    "p AS (SELECT src_key AS payer_key, sum(amount) AS a, sum(weight) AS w, count(*) AS n FROM tr GROUP BY 1)\n"
    "SELECT payer_key, lat.w[1] AS holder, lat.w[3] AS status, CAST(a AS DECIMAL(28,2)) AS total_amount, "
    "p.w::BIGINT AS total_weight, n::BIGINT AS transfers FROM p LEFT JOIN lat ON p.payer_key = lat.account_key")

UNKNOWN_ACCOUNT_TRANSFERS_SQL = (
    TRANSFER_CTES + ",\n"
    "m AS (SELECT topic, \"partition\", \"offset\", f[1] AS payer_key, f[2] AS payee_key FROM tf WHERE len(f) >= 2),\n"
    "k AS (SELECT DISTINCT lower(account_key) AS k FROM account_directory),\n"
    "j AS (SELECT m.*, lower(payer_key) IN (SELECT k FROM k) AS pk, lower(payee_key) IN (SELECT k FROM k) AS qk FROM m)\n"
    "SELECT topic, \"partition\", \"offset\", payer_key, payee_key, "
    "CASE WHEN NOT pk AND NOT qk THEN 'both' WHEN NOT pk THEN 'payer' ELSE 'payee' END AS unknown "
    "FROM j WHERE NOT pk OR NOT qk")

# ---------------------------------------------------------------- topics

_ALL = "(SELECT * FROM transfer_msgs UNION ALL SELECT * FROM reading_msgs UNION ALL SELECT * FROM text_msgs)"

PARTITION_OFFSET_SUMMARY_SQL = (
    "WITH " + _messages(_ALL, "m") + "\n"
    "SELECT topic, \"partition\", min(\"offset\") AS min_offset, max(\"offset\") AS max_offset, "
    "count(*)::BIGINT AS messages, (max(\"offset\") - min(\"offset\") + 1 - count(*))::BIGINT AS missing, "
    "(sum(copies) - count(*))::BIGINT AS redeliveries, min(ts) AS min_ts, max(ts) AS max_ts FROM m GROUP BY 1, 2")

DUPLICATE_DELIVERY_REPORT_SQL = (
    "WITH " + _messages("transfer_msgs", "m") + "\n"
    "SELECT 'delivery' AS kind, topic, \"partition\", \"offset\", NULL::VARCHAR AS value, copies::BIGINT AS copies "
    "FROM m WHERE copies > 1 UNION ALL "
    f"SELECT 'resend', NULL, NULL, NULL, {utf8('value')}, count(*)::BIGINT FROM m WHERE value IS NOT NULL "
    "GROUP BY value HAVING count(*) > 1")

LATE_MESSAGE_REPORT_SQL = (
    "WITH " + _messages(_ALL, "m") + ",\n"
    "w AS (SELECT topic, \"partition\", \"offset\", ts, max(ts) OVER (PARTITION BY topic, \"partition\" "
    "ORDER BY \"offset\" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)\n"
    "SELECT topic, \"partition\", \"offset\", ts, (epoch_us(prior) - epoch_us(ts)) / 1e6 AS lag_seconds "
    "FROM w WHERE ts < prior")

MESSAGE_RATE_PER_MINUTE_SQL = (
    "WITH " + _messages(_ALL, "m") + "\n"
    "SELECT topic, make_timestamptz(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) AS minute_start, "
    "count(*)::BIGINT AS messages, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes, "
    "count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values FROM m GROUP BY 1, 2")

READING_CTES = (
    "WITH " + _messages("reading_msgs", "rm") + ",\n"
    f"rd AS (SELECT topic, \"partition\", \"offset\", ts, {utf8('key')} AS key, "
    f"{int32(utf8('value'))} AS reading FROM rm)")

VALID_INTEGER_READINGS_SQL = (
    READING_CTES + "\nSELECT topic, \"partition\", \"offset\", reading FROM rd WHERE reading IS NOT NULL")

READING_STATS_PER_MINUTE_SQL = (
    READING_CTES + "\nSELECT topic, make_timestamptz(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60000000) "
    "AS minute_start, count(reading)::BIGINT AS readings, count(*) FILTER (WHERE reading IS NULL)::BIGINT AS invalid, "
    "min(reading) AS min_reading, max(reading) AS max_reading, avg(reading)::DOUBLE AS mean_reading FROM rd GROUP BY 1, 2")


def moving_average_sql(n: int, series: str, order: str, cols: str, where: str = "TRUE") -> str:
    """Truncated mean of the last ``n`` valid readings, repeated on invalid messages."""
    return (
        READING_CTES + ",\n"
        f"s AS (SELECT * FROM rd WHERE {where}),\n"
        f"v AS (SELECT *, sum(reading) OVER (PARTITION BY {series} ORDER BY {order} ROWS {n - 1} PRECEDING) AS sm, "
        f"count(reading) OVER (PARTITION BY {series} ORDER BY {order} ROWS {n - 1} PRECEDING) AS ct "
        f"FROM s WHERE reading IS NOT NULL),\n"
        "a AS (SELECT s.*, CASE WHEN v.sm IS NOT NULL THEN (CASE WHEN v.sm >= 0 THEN v.sm // v.ct "
        "ELSE -((-v.sm) // v.ct) END) END AS mv FROM s LEFT JOIN v USING (topic, \"partition\", \"offset\")),\n"
        f"b AS (SELECT *, last_value(mv IGNORE NULLS) OVER (PARTITION BY {series} ORDER BY {order} "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mean FROM a)\n"
        f"SELECT {cols}, mean::BIGINT AS mean FROM b WHERE mean IS NOT NULL")


MOVING_AVERAGE_SQL = moving_average_sql(3, "topic, \"partition\"", "\"offset\"",
                                        "topic, \"partition\", \"offset\"")
SENSOR_MOVING_AVERAGE_SQL = moving_average_sql(10, "key", "ts, topic, \"partition\", \"offset\"",
                                               "key, topic, \"partition\", \"offset\"", "key IS NOT NULL")
GLOBAL_MOVING_AVERAGE_SQL = moving_average_sql(3, "1", "ts, topic, \"partition\", \"offset\"",
                                               "topic, \"partition\", \"offset\"")

# ---------------------------------------------------------------- words

TEXT_CTES = (
    "WITH " + _messages("text_msgs", "xm") + ",\n"
    f"xl AS (SELECT topic, \"partition\", \"offset\", ts, {utf8('key')} AS msg_key, {utf8('value')} AS v FROM xm),\n"
    "xt AS (SELECT *, CASE WHEN v IS NULL THEN [] WHEN rtrim(v, ' ') = '' AND v <> '' THEN [] "
    "ELSE string_split(rtrim(v, ' '), ' ') END AS toks FROM xl),\n"
    "xp AS (SELECT topic, \"partition\", \"offset\", ts, msg_key, toks, unnest(range(len(toks))) AS pos FROM xt),\n"
    "xw AS (SELECT topic, \"partition\", \"offset\", ts, msg_key, pos, toks[pos + 1] AS word FROM xp)")

TOKENIZE_LINES_SQL = TEXT_CTES + "\nSELECT topic, \"partition\", \"offset\", pos::INTEGER AS pos, word AS token FROM xw"
WORD_COUNTS_SQL = TEXT_CTES + "\nSELECT word, count(*)::BIGINT AS count FROM xw GROUP BY 1"
WORD_COUNTS_BY_KEY_SQL = TEXT_CTES + "\nSELECT msg_key, word, count(*)::BIGINT AS count FROM xw GROUP BY 1, 2"
_HOURLY = (",\nhw AS (SELECT CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000 AS h, word, "
           "count(*) AS c FROM xw GROUP BY 1, 2)")
HOURLY_WORD_COUNTS_SQL = (
    TEXT_CTES + _HOURLY + "\nSELECT make_timestamptz(h) AS window_start, make_timestamptz(h + 3600000000) AS window_end, "
    "word, c::BIGINT AS count FROM hw")
TOP_WORDS_PER_HOUR_SQL = (
    TEXT_CTES + _HOURLY + ",\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY c DESC, word) AS rank FROM hw WHERE word <> '')\n"
    "SELECT make_timestamptz(h) AS window_start, rank::INTEGER AS rank, word, c::BIGINT AS count FROM r WHERE rank <= 10")
WINDOWED_WORD_COUNT_SQL = (
    TEXT_CTES + ",\n"
    "p AS (SELECT CAST(floor(epoch_us(ts) / 2000000) AS BIGINT) AS pane, word, count(*) AS c FROM xw GROUP BY 1, 2),\n"
    "x AS (SELECT (pane + k) * 2000000 AS e, word, c FROM p, range(1, 301) t(k))\n"
    "SELECT make_timestamptz(e - 600000000) AS window_start, make_timestamptz(e) AS window_end, word, "
    "sum(c)::BIGINT AS count FROM x GROUP BY e, word")

# ---------------------------------------------------------------- landing folders

_LANDED = (
    "WITH lf AS (SELECT path, line_no, regexp_replace(line, '\\r$', '') AS value, "
    "regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(path, '([^/]*)$', 1) AS name "
    "FROM landed_files),\n"
    "vis AS (SELECT * FROM lf WHERE NOT regexp_matches(name, '^[_.]')),\n"
    "d AS (SELECT * FROM vis WHERE folder = '/data/landing/trans03')")

FOLDER_LINES_TO_TOPIC_SQL = _LANDED + "\nSELECT path, line_no, value FROM d"
MATCHING_FILES_TO_TOPIC_SQL = _LANDED + "\nSELECT path, line_no, value FROM d WHERE contains(name, 'text')"

_LANDED_PARSED = (
    _LANDED + ",\n"
    "dp AS (SELECT path, line_no, value, string_split(value, chr(1)) AS f FROM d),\n"
    f"dt AS (SELECT path, line_no, len(f) AS nf, f[1] AS src_key, f[2] AS dst_key, {amount('f[3]')} AS amount, "
    f"{int32('f[4]')} AS weight FROM dp)")

INGEST_LANDED_TRANSFERS_SQL = (
    _LANDED_PARSED + "\nSELECT path, line_no, src_key, dst_key, amount, weight FROM dt "
    "WHERE nf >= 4 AND amount IS NOT NULL AND weight IS NOT NULL")

QUARANTINE_LANDED_LINES_SQL = (
    _LANDED_PARSED.replace("dt AS (SELECT path, line_no, len(f)", "dt AS (SELECT path, line_no, value, len(f)")
    + "\nSELECT path, line_no, value, CASE WHEN nf < 4 THEN 'fields' WHEN amount IS NULL THEN 'amount' "
    "ELSE 'count' END AS reason FROM dt WHERE nf < 4 OR amount IS NULL OR weight IS NULL")

LANDED_FILES_GRAPH_SUMMARY_SQL = (
    _LANDED_PARSED + ",\nte AS (SELECT * FROM dt WHERE nf >= 4 AND weight IS NOT NULL),\n"
    + DEGREE_CTES + "\n" + summary_of("deg"))

COMBINED_OUT_DEGREES_SQL = (
    TRANSFER_CTES + ",\n"
    "lf AS (SELECT regexp_replace(line, '\\r$', '') AS value, regexp_extract(path, '([^/]*)$', 1) AS name "
    "FROM landed_files),\n"
    f"fe AS (SELECT string_split(value, chr(1)) AS f FROM lf WHERE NOT regexp_matches(name, '^[_.]')),\n"
    f"fk AS (SELECT f[1] AS src_key FROM fe WHERE len(f) >= 4 AND {int32('f[4]')} IS NOT NULL),\n"
    "bk AS (SELECT src_key, 1 AS t, 0 AS fl FROM te UNION ALL SELECT src_key, 0, 1 FROM fk)\n"
    f"SELECT {vid('src_key')} AS id, sum(t)::BIGINT AS from_topics, sum(fl)::BIGINT AS from_files, "
    "count(*)::BIGINT AS out_degree FROM bk GROUP BY 1")

LANDED_LINES_MISSING_FROM_TOPIC_SQL = (
    _LANDED + ",\n"
    f"mt AS (SELECT DISTINCT {utf8('value')} AS v FROM transfer_msgs WHERE value IS NOT NULL)\n"
    "SELECT path, line_no, value AS line FROM d WHERE value NOT IN (SELECT v FROM mt)")

# ---------------------------------------------------------------- graph structure

_PAIRS = (
    ",\npr AS (SELECT DISTINCT " + vid("src_key") + " AS src, " + vid("dst_key") + " AS dst FROM te),\n"
    "sp AS (SELECT * FROM pr WHERE src <> dst),\n"
    "und AS (SELECT src AS u, dst AS v FROM sp UNION SELECT dst, src FROM sp)")

TRIANGLE_COUNTS_SQL = (
    TRANSFER_CTES + _PAIRS + ",\n"
    "tri AS (SELECT a.u AS x, a.v AS y, b.v AS z FROM und a JOIN und b ON a.v = b.u AND a.u < a.v AND b.u < b.v "
    "JOIN und c ON c.u = a.u AND c.v = b.v),\n"
    "per AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM tri UNION ALL SELECT y FROM tri "
    "UNION ALL SELECT z FROM tri) GROUP BY id)\n"
    "SELECT DISTINCT und.u AS id, coalesce(per.n, 0)::BIGINT AS triangles FROM und LEFT JOIN per ON und.u = per.id")

DIRECTED_THREE_CYCLES_SQL = (
    TRANSFER_CTES + ",\n"
    f"m AS (SELECT {vid('src_key')} AS src, {vid('dst_key')} AS dst, count(*) AS n FROM te GROUP BY 1, 2),\n"
    "sm AS (SELECT * FROM m WHERE src <> dst)\n"
    "SELECT p.src AS a, p.dst AS b, q.dst AS c, (p.n * q.n * r.n)::BIGINT AS edges FROM sm p "
    "JOIN sm q ON q.src = p.dst JOIN sm r ON r.src = q.dst AND r.dst = p.src "
    "WHERE p.src < p.dst AND p.src < q.dst")

RECIPROCAL_TRANSFER_PAIRS_SQL = (
    TRANSFER_CTES + ",\n"
    f"m AS (SELECT {vid('src_key')} AS src, {vid('dst_key')} AS dst, count(*) AS k, sum(amount) AS a "
    "FROM tr GROUP BY 1, 2)\n"
    "SELECT x.src AS a, x.dst AS b, x.k::BIGINT AS ab_transfers, CAST(x.a AS DECIMAL(28,2)) AS ab_amount, "
    "y.k::BIGINT AS ba_transfers, CAST(y.a AS DECIMAL(28,2)) AS ba_amount FROM m x JOIN m y "
    "ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst")

TWO_HOP_REACH_SQL = (
    TRANSFER_CTES + _PAIRS + ",\n"
    "r AS (SELECT src AS id, dst AS t FROM sp UNION SELECT a.src, b.dst FROM sp a JOIN sp b ON a.dst = b.src "
    "WHERE a.src <> b.dst),\n"
    "r1 AS (SELECT src AS id, count(*) AS n FROM sp GROUP BY 1),\n"
    "r2 AS (SELECT id, count(*) AS n FROM r GROUP BY 1)\n"
    "SELECT s.id, coalesce(r1.n, 0)::BIGINT AS reach1, coalesce(r2.n, 0)::BIGINT AS reach2 "
    "FROM (SELECT DISTINCT src AS id FROM pr) s LEFT JOIN r1 USING (id) LEFT JOIN r2 USING (id)")

HOURLY_GRAPH_SNAPSHOTS_SQL = (
    TRANSFER_CTES + ",\n"
    f"he AS (SELECT {vid('src_key')} AS s, {vid('dst_key')} AS d, "
    "CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000 AS h FROM te),\n"
    "hrs AS (SELECT unnest(range(min(h), max(h) + 1, 3600000000)) AS h FROM he),\n"
    "ends AS (SELECT hrs.h AS snap, s AS id, 1 AS o, 0 AS i FROM hrs JOIN he ON he.h <= hrs.h "
    "UNION ALL SELECT hrs.h, d, 0, 1 FROM hrs JOIN he ON he.h <= hrs.h),\n"
    "deg AS (SELECT snap, id, sum(o) AS o, sum(i) AS i, sum(o) + sum(i) AS t FROM ends GROUP BY 1, 2)\n"
    "SELECT make_timestamptz(snap + 3600000000) AS snapshot_end, count(*)::BIGINT AS num_vertices, "
    "sum(o)::BIGINT AS num_edges, arg_max(id, (o, -id)) AS max_out_id, max(o)::BIGINT AS max_out_degree, "
    "arg_max(id, (i, -id)) AS max_in_id, max(i)::BIGINT AS max_in_degree, arg_max(id, (t, -id)) AS max_id, "
    "max(t)::BIGINT AS max_degree FROM deg GROUP BY snap")

TRANSFER_VERTEX_DIRECTORY_GRAPH_SQL = (
    TRANSFER_CTES + ",\n" + DEGREE_CTES + ",\n"
    "keys AS (SELECT DISTINCT key FROM (SELECT src_key AS key FROM te UNION ALL SELECT dst_key FROM te "
    "UNION ALL SELECT account_key FROM account_directory)),\n"
    f"kv AS (SELECT {vid('key')} AS id, min(key) AS key FROM keys GROUP BY 1),\n"
    "lat AS (SELECT account_key AS key, arg_max((holder, status), (updated_at, holder IS NOT NULL, holder, "
    "status IS NOT NULL, status)) AS w "
    "FROM account_directory GROUP BY 1)\n"
    "SELECT kv.id, kv.key, lat.w[1] AS holder, lat.w[2] AS status, coalesce(out_degree, 0)::BIGINT AS out_degree, "
    "coalesce(in_degree, 0)::BIGINT AS in_degree FROM kv LEFT JOIN lat USING (key) LEFT JOIN deg USING (id)")

# ---------------------------------------------------------------- registry

ORACLE_SQL = {
    "events_transfer_graph_summary": EVENTS_TRANSFER_GRAPH_SUMMARY_SQL,
    "transfer_graph_summary": TRANSFER_GRAPH_SUMMARY_SQL,
    "transfer_graph_summary_stream": TRANSFER_GRAPH_SUMMARY_SQL,
    "seeded_graph_summary": SEEDED_GRAPH_SUMMARY_SQL,
    "out_degrees": OUT_DEGREES_SQL,
    "in_degrees": IN_DEGREES_SQL,
    "degrees": DEGREES_SQL,
    "degree_distribution": DEGREE_DISTRIBUTION_SQL,
    "weighted_degrees": WEIGHTED_DEGREES_SQL,
    "hourly_graph_snapshots": HOURLY_GRAPH_SNAPSHOTS_SQL,
    "transfer_graph_vertices": TRANSFER_GRAPH_VERTICES_SQL,
    "account_ids": ACCOUNT_IDS_SQL,
    "hash_collisions": HASH_COLLISIONS_SQL,
    "decode_messages": DECODE_MESSAGES_SQL,
    "parse_transfer_lines": PARSE_TRANSFER_LINES_SQL,
    "quarantine_transfer_lines": QUARANTINE_TRANSFER_LINES_SQL,
    "graph_size": GRAPH_SIZE_SQL,
    "max_degree_vertices": MAX_DEGREE_VERTICES_SQL,
    "people_graph_export": PEOPLE_GRAPH_EXPORT_SQL,
    "edge_report_text": EDGE_REPORT_TEXT_SQL,
    "quarantine_edge_lines": QUARANTINE_EDGE_LINES_SQL,
    "edge_log_lengths": EDGE_LOG_LENGTHS_SQL,
    "edge_log_stream": EDGE_LOG_STREAM_SQL,
    "top_payers_by_amount": TOP_PAYERS_BY_AMOUNT_SQL,
    "pair_flows": PAIR_FLOWS_SQL,
    "self_transfer_report": SELF_TRANSFER_REPORT_SQL,
    "top_counterparties": TOP_COUNTERPARTIES_SQL,
    "daily_account_flows": DAILY_ACCOUNT_FLOWS_SQL,
    "payer_amount_stats": PAYER_AMOUNT_STATS_SQL,
    "transfer_amount_zscores": TRANSFER_AMOUNT_ZSCORES_SQL,
    "payer_sliding_counts": PAYER_SLIDING_COUNTS_SQL,
    "running_transfer_totals_stream": RUNNING_TRANSFER_TOTALS_SQL,
    "publish_running_totals": PUBLISH_RUNNING_TOTALS_SQL,
    "running_transfer_counts": RUNNING_TRANSFER_COUNTS_SQL,
    "running_amount_sums_double": RUNNING_AMOUNT_SUMS_DOUBLE_SQL,
    "payer_hourly_totals_stream": PAYER_HOURLY_TOTALS_SQL,
    "resumable_transfer_ingest": RESUMABLE_TRANSFER_INGEST_SQL,
    "transfer_graph_edges_stream": TRANSFER_GRAPH_EDGES_SQL,
    "account_directory_latest": ACCOUNT_DIRECTORY_LATEST_SQL,
    "payer_totals_with_holder": PAYER_TOTALS_WITH_HOLDER_SQL,
    "unknown_account_transfers": UNKNOWN_ACCOUNT_TRANSFERS_SQL,
    "partition_offset_summary": PARTITION_OFFSET_SUMMARY_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "late_message_report": LATE_MESSAGE_REPORT_SQL,
    "message_rate_per_minute": MESSAGE_RATE_PER_MINUTE_SQL,
    "valid_integer_readings": VALID_INTEGER_READINGS_SQL,
    "reading_stats_per_minute": READING_STATS_PER_MINUTE_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "moving_average_stream": MOVING_AVERAGE_SQL,
    "sensor_moving_average": SENSOR_MOVING_AVERAGE_SQL,
    "global_moving_average": GLOBAL_MOVING_AVERAGE_SQL,
    "tokenize_lines": TOKENIZE_LINES_SQL,
    "word_counts": WORD_COUNTS_SQL,
    "word_counts_by_key": WORD_COUNTS_BY_KEY_SQL,
    "hourly_word_counts": HOURLY_WORD_COUNTS_SQL,
    "top_words_per_hour": TOP_WORDS_PER_HOUR_SQL,
    "windowed_word_count_stream": WINDOWED_WORD_COUNT_SQL,
}
