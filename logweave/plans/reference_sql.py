"""Reference SQL for DuckDB: independent statements of what some jobs return.

Each constant is a complete query over the input tables registered as views
under their own names (``request_messages``, ``log_records``, ...). Tests run
them in DuckDB and compare the results with the Spark jobs. Timestamps are
returned as UTC wall-clock values without a zone.
"""

# Request messages decoded into request events: the five payload fields,
# the event time and the topic position. A payload that is not one JSON
# object gives NULL fields; the response time counts only as a JSON number.
_REQUEST_EVENTS = r"""
msg AS (
    SELECT "partition", "offset", "timestamp" AS arrival, decode(value) AS txt
    FROM request_messages
),
obj AS (
    SELECT *,
        CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
             THEN txt::JSON END AS j
    FROM msg
),
fields AS (
    SELECT "partition", "offset", arrival,
        json_extract_string(j, '$.timestamp') AS "timestamp",
        json_extract_string(j, '$.service') AS service,
        json_extract_string(j, '$.endpoint') AS endpoint,
        json_extract_string(j, '$.category') AS category,
        CASE WHEN json_type(j, '$.response_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract(j, '$.response_time') AS DOUBLE) END AS response_time
    FROM obj
),
events AS (
    SELECT *,
        CASE WHEN regexp_full_match("timestamp",
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
             THEN timezone('UTC', TRY_CAST(
                CASE WHEN regexp_matches("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$') THEN "timestamp"
                     ELSE "timestamp" || 'Z' END AS TIMESTAMPTZ))
        END AS event_time
    FROM fields
)"""

# Minute (or day) window start as epoch-aligned UTC wall-clock time.
_MINUTE = "make_timestamp(CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) * 60000000)"
_DAY = "make_timestamp(CAST(floor(epoch_us(event_time) / 86400000000) AS BIGINT) * 86400000000)"



def _mean_time(expr: str = "response_time") -> str:
    return f"avg({expr})"


ERRORS_PER_MINUTE_SQL = f"""
WITH {_REQUEST_EVENTS}
SELECT {_MINUTE} AS window_start, {_MINUTE} + INTERVAL 1 MINUTE AS window_end, service,
       CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS errors
FROM events WHERE event_time IS NOT NULL
GROUP BY ALL
"""

REQUESTS_PER_SERVICE_SQL = f"""
WITH {_REQUEST_EVENTS}
SELECT {_MINUTE} AS window_start, {_MINUTE} + INTERVAL 1 MINUTE AS window_end, service,
       CAST(count(*) AS BIGINT) AS requests
FROM events WHERE event_time IS NOT NULL
GROUP BY ALL
"""

AVG_RESPONSE_TIME_SQL = f"""
WITH {_REQUEST_EVENTS}
SELECT {_MINUTE} AS window_start, {_MINUTE} + INTERVAL 1 MINUTE AS window_end, service,
       {_mean_time()} AS avg_response_time
FROM events WHERE event_time IS NOT NULL
GROUP BY ALL
"""

ENDPOINT_HITS_SQL = f"""
WITH {_REQUEST_EVENTS}
SELECT {_MINUTE} AS window_start, {_MINUTE} + INTERVAL 1 MINUTE AS window_end, endpoint,
       CAST(count(*) AS BIGINT) AS hits
FROM events WHERE event_time IS NOT NULL
GROUP BY ALL
"""

TOP_THREE_ENDPOINTS_SQL = f"""
WITH {_REQUEST_EVENTS},
hits AS (
    SELECT {_MINUTE} AS window_start, {_MINUTE} + INTERVAL 1 MINUTE AS window_end, endpoint,
           CAST(count(*) AS BIGINT) AS hits
    FROM events WHERE event_time IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY window_start
        ORDER BY hits DESC, endpoint ASC NULLS LAST) AS INTEGER) AS rank
    FROM hits
)
SELECT window_start, window_end, rank, endpoint, hits FROM ranked WHERE rank <= 3
"""


def _combined_metrics(bucket: str, width: str) -> str:
    return f"""
WITH {_REQUEST_EVENTS},
timed AS (SELECT *, {bucket} AS window_start FROM events WHERE event_time IS NOT NULL),
per_service AS (
    SELECT window_start, service,
           CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS errors,
           CAST(count(*) AS BIGINT) AS requests,
           {_mean_time()} AS avg_response_time
    FROM timed GROUP BY ALL
),
per_endpoint AS (
    SELECT window_start, endpoint, CAST(count(*) AS BIGINT) AS hits FROM timed GROUP BY ALL
)
SELECT window_start, window_start + {width} AS window_end, service, NULL::VARCHAR AS endpoint,
       errors, NULL::BIGINT AS requests, NULL::DOUBLE AS avg_response_time, NULL::BIGINT AS hits,
       'errors_per_minute' AS metric_type, strftime(window_start, '%Y-%m-%d') AS date
FROM per_service
UNION ALL
SELECT window_start, window_start + {width}, service, NULL, NULL, requests, NULL, NULL,
       'requests_per_service', strftime(window_start, '%Y-%m-%d')
FROM per_service
UNION ALL
SELECT window_start, window_start + {width}, service, NULL, NULL, NULL, avg_response_time, NULL,
       'avg_response_time', strftime(window_start, '%Y-%m-%d')
FROM per_service
UNION ALL
SELECT window_start, window_start + {width}, NULL, endpoint, NULL, NULL, NULL, hits,
       'top_endpoints', strftime(window_start, '%Y-%m-%d')
FROM per_endpoint
"""


MINUTE_METRICS_SQL = _combined_metrics(_MINUTE, "INTERVAL 1 MINUTE")
DAILY_METRICS_SQL = _combined_metrics(_DAY, "INTERVAL 1 DAY")

SERVICE_HEALTH_DAILY_SQL = f"""
WITH {_REQUEST_EVENTS}
SELECT CAST(event_time AS DATE) AS event_date, service,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE category = 'ERROR') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS criticals,
       (count(*) FILTER (WHERE category = 'ERROR') + count(*) FILTER (WHERE category = 'CRITICAL'))
           / count(*) AS error_rate,
       {_mean_time()} AS avg_response_time,
       quantile_disc(response_time, 0.95) AS p95_response_time
FROM events WHERE event_time IS NOT NULL
GROUP BY ALL
"""

ROUTE_METRICS_HOURLY_SQL = f"""
WITH {_REQUEST_EVENTS},
routed AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start,
        CASE WHEN endpoint IS NULL THEN NULL ELSE
            array_to_string(list_transform(string_split(split_part(endpoint, '?', 1), '/'),
                lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{{id}}' ELSE s END), '/')
        END AS r0
    FROM events WHERE event_time IS NOT NULL
)
SELECT hour_start, service,
       CASE WHEN r0 <> '/' AND ends_with(r0, '/') THEN r0[1:length(r0) - 1] ELSE r0 END AS route,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS criticals,
       {_mean_time()} AS avg_response_time
FROM routed GROUP BY ALL
"""

ROUTE_LATENCY_REGRESSIONS_SQL = f"""
WITH {_REQUEST_EVENTS},
routed AS (
    SELECT service, response_time, CAST(floor(epoch_us(event_time) / 3600000000) AS BIGINT) AS hour,
        array_to_string(list_transform(string_split(split_part(endpoint, '?', 1), '/'),
            lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{{id}}' ELSE s END), '/') AS r0
    FROM events
    WHERE event_time IS NOT NULL AND service IS NOT NULL AND endpoint IS NOT NULL AND response_time IS NOT NULL
),
hourly AS (
    SELECT service, CASE WHEN r0 <> '/' AND ends_with(r0, '/') THEN r0[1:length(r0) - 1] ELSE r0 END AS route,
           hour, CAST(count(*) AS BIGINT) AS requests, quantile_disc(response_time, 0.95) AS p95
    FROM routed GROUP BY ALL
)
SELECT make_timestamp(c.hour * 3600000000) AS hour_start, c.service, c.route, c.requests,
       c.p95 AS p95_response_time, p.requests AS prior_requests, p.p95 AS prior_p95_response_time,
       CASE WHEN p.p95 <> 0 THEN c.p95 / p.p95 END AS p95_ratio,
       (c.requests >= 5 AND p.requests >= 5 AND c.p95 > 1.5 * p.p95) AS regressed
FROM hourly c JOIN hourly p ON c.service = p.service AND c.route = p.route AND c.hour = p.hour + 168
"""

SLIDING_REQUEST_RATES_SQL = f"""
WITH {_REQUEST_EVENTS},
slots AS (
    SELECT CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) AS slot, service, category
    FROM events WHERE event_time IS NOT NULL
),
fanned AS (SELECT slot - k AS start_slot, service, category FROM slots, range(0, 5) t(k))
SELECT make_timestamp(start_slot * 60000000) AS window_start,
       make_timestamp((start_slot + 5) * 60000000) AS window_end, service,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS errors,
       count(*) FILTER (WHERE category = 'CRITICAL') / count(*) AS error_rate
FROM fanned GROUP BY ALL
"""

DEDUPED_RAW_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM log_records
"""

CURRENT_METRIC_ROWS_SQL = """
SELECT batch_id, cluster, timezone('UTC', window_start) AS window_start,
       timezone('UTC', window_end) AS window_end, service, endpoint, errors, requests,
       avg_response_time, hits, metric_type, date
FROM (
    SELECT *, row_number() OVER (PARTITION BY cluster, metric_type, window_start, service, endpoint
                                 ORDER BY batch_id DESC) AS rn
    FROM metric_updates
) WHERE rn = 1
"""

INCIDENT_RESOLUTION_TIMES_SQL = """
SELECT service, severity, CAST(count(*) AS BIGINT) AS incidents,
       CAST(count(*) FILTER (WHERE resolved_at IS NULL) AS BIGINT) AS open_incidents,
       CAST(sum(epoch_us(resolved_at) - epoch_us(opened_at)) AS DOUBLE)
           / CAST(count(epoch_us(resolved_at) - epoch_us(opened_at)) AS DOUBLE) / 60000000.0 AS mean_minutes,
       max(epoch_us(resolved_at) - epoch_us(opened_at)) / 60000000.0 AS max_minutes
FROM incidents GROUP BY ALL
"""

LATEST_FILE_LINES_SQL = """
WITH newest AS (SELECT host, path, max(mtime) AS mtime FROM log_file_lines GROUP BY ALL)
SELECT DISTINCT l.host, l.path, timezone('UTC', l.mtime) AS mtime, l.line_no, l.line
FROM log_file_lines l JOIN newest n ON l.host = n.host AND l.path = n.path AND l.mtime = n.mtime
"""

# Raw log lines split at tabs. A payload that is not valid UTF-8 decodes to
# NULL here; such lines never carry a valid event time or line id, so they
# drop out of every statement below exactly as they do in the jobs.
_LOG_PIECES = r"""
raw AS (
    SELECT "partition", "offset", "timestamp" AS arrival, value, TRY(decode(value)) AS line
    FROM log_records
),
pieces AS (
    SELECT *, CASE WHEN line IS NOT NULL THEN string_split(line, chr(9)) END AS p FROM raw
),
fields AS (
    SELECT *, len(p) AS n, p[1] AS line_id, p[2] AS month, p[3] AS day, p[4] AS clock,
           p[5] AS level, p[6] AS component, p[7] AS pid, p[8] AS content, p[9] AS event_id,
           p[10] AS template
    FROM pieces
),
timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(day, '[0-9]{1,2}')
              AND regexp_full_match(clock, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                lower(month)) IS NOT NULL
              AND TRY_CAST(split_part(clock, ':', 1) AS INTEGER) <= 23
              AND TRY_CAST(split_part(clock, ':', 2) AS INTEGER) <= 59
              AND TRY_CAST(split_part(clock, ':', 3) AS INTEGER) <= 59
             THEN TRY(make_timestamp(2026,
                    list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                                  lower(month)),
                    TRY_CAST(day AS INTEGER), TRY_CAST(split_part(clock, ':', 1) AS INTEGER),
                    TRY_CAST(split_part(clock, ':', 2) AS INTEGER), TRY_CAST(split_part(clock, ':', 3) AS INTEGER)))
        END AS event_time
    FROM fields
)"""

# Severity band of a status code text (surrounding characters up to U+0020 removed).
_SEVERITY = r"""
    CASE WHEN regexp_full_match(regexp_replace(event_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+')
         THEN CASE
            WHEN TRY_CAST(regexp_replace(event_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) BETWEEN 200 AND 299 THEN 'INFO'
            WHEN TRY_CAST(regexp_replace(event_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) BETWEEN 300 AND 399 THEN 'WARN'
            WHEN TRY_CAST(regexp_replace(event_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) BETWEEN 400 AND 499 THEN 'ERROR'
            WHEN TRY_CAST(regexp_replace(event_id, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) BETWEEN 500 AND 599 THEN 'CRITICAL'
            ELSE 'UNKNOWN' END
         ELSE 'UNKNOWN' END"""

TEMPLATE_FREQUENCY_SQL = f"""
WITH {_LOG_PIECES}
SELECT CAST(event_time AS DATE) AS event_date, component, event_id, template,
       CAST(count(*) AS BIGINT) AS lines, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM timed WHERE n >= 10 AND event_time IS NOT NULL
GROUP BY ALL
"""

LEVEL_COUNTS_SQL = f"""
WITH {_LOG_PIECES}
SELECT date_trunc('hour', event_time) AS hour_start, component, upper(level) AS level,
       CAST(count(*) AS BIGINT) AS lines
FROM timed WHERE n >= 10 AND event_time IS NOT NULL
GROUP BY ALL
"""

CLEAN_LOG_ROWS_SQL = f"""
WITH {_LOG_PIECES}
SELECT "partition", "offset", timezone('UTC', arrival) AS kafka_timestamp,
       TRY_CAST(line_id AS BIGINT) AS line_id, event_time, level, component, TRY_CAST(pid AS INTEGER) AS pid,
       content, event_id, template, {_SEVERITY} AS error_category
FROM timed
WHERE value IS NOT NULL AND n >= 10
  AND regexp_full_match(line_id, '[0-9]+') AND TRY_CAST(line_id AS BIGINT) IS NOT NULL
  AND regexp_full_match(pid, '[0-9]+') AND TRY_CAST(pid AS INTEGER) IS NOT NULL
  AND event_time IS NOT NULL
"""

# Auth lines: sign-ins and failed password checks with user and address.
_AUTH = r"""
auth AS (
    SELECT "partition", "offset", component, event_time,
        CASE WHEN event_id = 'E301' THEN 'sign_in' ELSE 'failure' END AS kind,
        CASE WHEN event_id = 'E301'
             THEN regexp_extract(content, '(?s)^user (.*) signed in from (.*)$', 1)
             ELSE regexp_extract(content, '(?s)^password check failed for (.*) from (.*)$', 1) END AS "user",
        CASE WHEN event_id = 'E301'
             THEN regexp_extract(content, '(?s)^user (.*) signed in from (.*)$', 2)
             ELSE regexp_extract(content, '(?s)^password check failed for (.*) from (.*)$', 2) END AS address
    FROM timed
    WHERE (event_id = 'E301' AND regexp_full_match(content, '(?s)user .* signed in from .*'))
       OR (event_id = 'E302' AND regexp_full_match(content, '(?s)password check failed for .* from .*'))
)"""

USER_LOGIN_SESSIONS_SQL = f"""
WITH {_LOG_PIECES}, {_AUTH},
gaps AS (
    SELECT *, CASE WHEN max(epoch_us(event_time)) OVER (PARTITION BY "user" ORDER BY epoch_us(event_time)
                        RANGE BETWEEN 1799999999 PRECEDING AND 1 PRECEDING) IS NULL
                   THEN 1 ELSE 0 END AS new_session
    FROM auth WHERE event_time IS NOT NULL
),
numbered AS (
    SELECT *, sum(new_session) OVER (PARTITION BY "user" ORDER BY epoch_us(event_time)
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
    FROM gaps
)
SELECT "user", min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) FILTER (WHERE kind = 'sign_in') AS BIGINT) AS sign_ins,
       CAST(count(*) FILTER (WHERE kind = 'failure') AS BIGINT) AS failures,
       CAST(count(DISTINCT address) AS BIGINT) AS addresses
FROM numbered GROUP BY "user", sid
"""

AUTH_FAILURE_BURSTS_SQL = f"""
WITH {_LOG_PIECES}, {_AUTH},
failures AS (
    SELECT DISTINCT "partition", "offset", address, "user", event_time
    FROM auth WHERE kind = 'failure' AND event_time IS NOT NULL
),
gaps AS (
    SELECT *, CASE WHEN max(epoch_us(event_time)) OVER (PARTITION BY address ORDER BY epoch_us(event_time)
                        RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING) IS NULL
                   THEN 1 ELSE 0 END AS new_run
    FROM failures
),
numbered AS (
    SELECT *, sum(new_run) OVER (PARTITION BY address ORDER BY epoch_us(event_time)
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rid
    FROM gaps
)
SELECT address, min(event_time) AS burst_start, max(event_time) AS burst_end,
       CAST(count(*) AS BIGINT) AS failures, CAST(count(DISTINCT "user") AS BIGINT) AS users
FROM numbered GROUP BY address, rid HAVING count(*) >= 5
"""

SLOWEST_REQUESTS_SQL = f"""
WITH {_REQUEST_EVENTS},
positions AS (SELECT DISTINCT ON ("partition", "offset") * FROM events),
ranked AS (
    SELECT CAST(event_time AS DATE) AS event_date, service, response_time, endpoint, "partition", "offset",
           CAST(row_number() OVER (PARTITION BY CAST(event_time AS DATE), service
               ORDER BY response_time DESC, "partition", "offset") AS INTEGER) AS rank
    FROM positions
    WHERE event_time IS NOT NULL AND service IS NOT NULL AND response_time IS NOT NULL
)
SELECT event_date, service, rank, response_time, endpoint, "partition", "offset" FROM ranked WHERE rank <= 10
"""

_SPIKES = r"""
per_minute AS (
    SELECT service, CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) AS minute,
           count(*) FILTER (WHERE category = 'CRITICAL') AS errors
    FROM events WHERE event_time IS NOT NULL AND service IS NOT NULL GROUP BY ALL
),
based AS (
    SELECT *,
        coalesce(sum(errors) OVER w, 0) AS s, coalesce(sum(errors * errors) OVER w, 0) AS s2
    FROM per_minute
    WINDOW w AS (PARTITION BY service ORDER BY minute RANGE BETWEEN 60 PRECEDING AND 1 PRECEDING)
),
spikes AS (
    SELECT make_timestamp(minute * 60000000) AS window_start, service, CAST(errors AS BIGINT) AS errors,
           s / 60.0 AS baseline_mean, sqrt(greatest((s2 * 60.0 - s * s) / 3600.0, 0.0)) AS baseline_std
    FROM based
    WHERE errors >= 3 AND errors > s / 60.0 + 3 * sqrt(greatest((s2 * 60.0 - s * s) / 3600.0, 0.0))
)"""

ERROR_SPIKES_SQL = f"""
WITH {_REQUEST_EVENTS}, {_SPIKES}
SELECT * FROM spikes
"""

INCIDENT_ALERT_PRECISION_SQL = f"""
WITH {_REQUEST_EVENTS}, {_SPIKES},
inc AS (SELECT incident_id, service, timezone('UTC', opened_at) AS opened_at,
               timezone('UTC', resolved_at) AS resolved_at FROM incidents WHERE service IS NOT NULL),
pairs AS (
    SELECT s.service, s.window_start, i.incident_id FROM spikes s JOIN inc i
      ON s.service = i.service AND s.window_start >= i.opened_at
     AND (i.resolved_at IS NULL OR s.window_start < i.resolved_at)
),
services AS (SELECT service FROM spikes UNION SELECT service FROM inc)
SELECT v.service,
       CAST((SELECT count(*) FROM spikes s WHERE s.service = v.service) AS BIGINT) AS alerts,
       CAST((SELECT count(DISTINCT window_start) FROM pairs p WHERE p.service = v.service) AS BIGINT) AS true_alerts,
       CAST((SELECT count(*) FROM inc i WHERE i.service = v.service) AS BIGINT) AS incidents,
       CAST((SELECT count(DISTINCT incident_id) FROM pairs p WHERE p.service = v.service) AS BIGINT) AS detected,
       CASE WHEN (SELECT count(*) FROM spikes s WHERE s.service = v.service) > 0
            THEN (SELECT count(DISTINCT window_start) FROM pairs p WHERE p.service = v.service)
                 / (SELECT count(*) FROM spikes s WHERE s.service = v.service) END AS precision,
       CASE WHEN (SELECT count(*) FROM inc i WHERE i.service = v.service) > 0
            THEN (SELECT count(DISTINCT incident_id) FROM pairs p WHERE p.service = v.service)
                 / (SELECT count(*) FROM inc i WHERE i.service = v.service) END AS recall
FROM services v
"""

INCIDENT_IMPACT_SQL = f"""
WITH {_REQUEST_EVENTS},
ev AS (SELECT * FROM events WHERE event_time IS NOT NULL AND service IS NOT NULL),
horizon AS (SELECT max(event_time) AS h FROM ev),
inc AS (
    SELECT incident_id, service, timezone('UTC', opened_at) AS opened_at,
           coalesce(timezone('UTC', resolved_at), (SELECT h FROM horizon) + INTERVAL 1 MICROSECOND) AS ends
    FROM incidents WHERE service IS NOT NULL
)
SELECT i.incident_id, i.service,
    CAST(count(e.event_time) FILTER (WHERE e.event_time >= i.opened_at AND e.event_time < i.ends) AS BIGINT)
        AS requests_during,
    CAST(count(e.event_time) FILTER (WHERE e.event_time >= i.opened_at AND e.event_time < i.ends
                                      AND e.category = 'CRITICAL') AS BIGINT) AS criticals_during,
    {_mean_time("CASE WHEN e.event_time >= i.opened_at AND e.event_time < i.ends THEN e.response_time END")}
        AS avg_rt_during,
    CAST(count(e.event_time) FILTER (WHERE e.event_time >= i.opened_at - INTERVAL 1 HOUR
                                      AND e.event_time < i.opened_at) AS BIGINT) AS requests_before,
    CAST(count(e.event_time) FILTER (WHERE e.event_time >= i.opened_at - INTERVAL 1 HOUR
                                      AND e.event_time < i.opened_at AND e.category = 'CRITICAL') AS BIGINT)
        AS criticals_before,
    {_mean_time("CASE WHEN e.event_time >= i.opened_at - INTERVAL 1 HOUR AND e.event_time < i.opened_at "
                "THEN e.response_time END")} AS avg_rt_before
FROM inc i LEFT JOIN ev e ON e.service = i.service
GROUP BY i.incident_id, i.service
"""

LATE_ARRIVALS_SQL = f"""
WITH {_REQUEST_EVENTS},
positions AS (SELECT DISTINCT ON ("partition", "offset") * FROM events),
framed AS (
    SELECT *, max(event_time) OVER (ORDER BY arrival, "partition", "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM positions
)
SELECT "partition", "offset", timezone('UTC', arrival) AS kafka_timestamp, event_time, frontier,
       (epoch_us(frontier) - epoch_us(event_time)) / 1000000.0 AS behind_seconds,
       coalesce(make_timestamp((CAST(floor(epoch_us(event_time) / 60000000) AS BIGINT) + 1) * 60000000)
                <= frontier - INTERVAL 2 MINUTE, false) AS late
FROM framed WHERE event_time IS NOT NULL
"""

VALIDATED_REQUESTS_SQL = f"""
WITH {_REQUEST_EVENTS.replace('SELECT "partition", "offset", arrival,', 'SELECT "partition", "offset", arrival, j IS NOT NULL AS is_object,', 1)},
checked AS (
    SELECT "partition", "offset", timezone('UTC', arrival) AS kafka_timestamp,
        CASE WHEN NOT is_object THEN 'not_json'
             WHEN "timestamp" IS NULL THEN 'no_time'
             WHEN event_time IS NULL THEN 'bad_time'
             WHEN coalesce(service, '') = '' THEN 'no_service'
             WHEN coalesce(endpoint, '') = '' THEN 'no_endpoint'
             WHEN coalesce(category NOT IN ('INFO', 'WARN', 'ERROR', 'CRITICAL', 'UNKNOWN'), true)
                 THEN 'bad_category'
             WHEN coalesce(response_time < 0, true) THEN 'bad_response_time'
        END AS reason
    FROM events
)
SELECT "partition", "offset", kafka_timestamp, reason IS NULL AS valid, reason FROM checked
"""

NORMALIZED_ENDPOINTS_SQL = f"""
WITH {_REQUEST_EVENTS},
counted AS (SELECT endpoint, CAST(count(*) AS BIGINT) AS requests FROM events GROUP BY endpoint),
routed AS (
    SELECT *, CASE WHEN endpoint IS NULL THEN NULL ELSE
        array_to_string(list_transform(string_split(split_part(endpoint, '?', 1), '/'),
            lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{{id}}' ELSE s END), '/') END AS r0
    FROM counted
)
SELECT endpoint, CASE WHEN r0 <> '/' AND ends_with(r0, '/') THEN r0[1:length(r0) - 1] ELSE r0 END AS route,
       requests
FROM routed
"""

DAILY_ARCHIVE_TOTALS_SQL = """
WITH cur AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cluster, metric_type, window_start, service, endpoint
                                     ORDER BY batch_id DESC) AS rn
        FROM metric_updates
    ) WHERE rn = 1
),
counts AS (
    SELECT cluster, date, metric_type, service, endpoint, CAST(count(*) AS BIGINT) AS windows,
           CAST(sum(CASE metric_type WHEN 'errors_per_minute' THEN errors
                                     WHEN 'requests_per_service' THEN requests
                                     WHEN 'top_endpoints' THEN hits END) AS DOUBLE) AS value
    FROM cur WHERE metric_type <> 'avg_response_time' GROUP BY ALL
),
means AS (
    SELECT m.cluster, m.date, m.metric_type, m.service, m.endpoint, CAST(count(*) AS BIGINT) AS windows,
           sum(m.avg_response_time * r.requests)
           / nullif(CAST(sum(CASE WHEN m.avg_response_time IS NOT NULL THEN r.requests END) AS DOUBLE), 0)
               AS value
    FROM cur m LEFT JOIN cur r
      ON r.metric_type = 'requests_per_service' AND r.cluster = m.cluster
     AND r.window_start = m.window_start AND r.service IS NOT DISTINCT FROM m.service
    WHERE m.metric_type = 'avg_response_time'
    GROUP BY ALL
)
SELECT * FROM counts UNION ALL SELECT * FROM means
"""

FINAL_MINUTE_METRICS_SQL = f"""
WITH all_rows AS ({MINUTE_METRICS_SQL}),
{_REQUEST_EVENTS.strip()},
mark AS (SELECT max(event_time) - INTERVAL 2 MINUTE AS w FROM events)
SELECT * FROM all_rows WHERE window_end <= (SELECT w FROM mark)
"""

DEDUPED_REQUEST_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", value
FROM request_messages
"""

RAW_ARCHIVE_SQL = """
SELECT value FROM log_records WHERE value IS NOT NULL
"""

ERROR_ALERTS_SQL = f"""
WITH {_REQUEST_EVENTS},
per_minute AS (
    SELECT {_MINUTE} AS window_start, service,
           CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS errors,
           CAST(count(*) AS BIGINT) AS requests
    FROM events WHERE event_time IS NOT NULL AND service IS NOT NULL GROUP BY ALL
),
mark AS (SELECT max(event_time) - INTERVAL 2 MINUTE AS w FROM events WHERE service IS NOT NULL)
SELECT * FROM per_minute
WHERE errors >= 5 AND errors >= 0.2 * requests
  AND window_start + INTERVAL 1 MINUTE <= (SELECT w FROM mark)
"""

# Log lines adapted to request events, then the four per-minute metrics.
LOG_MINUTE_METRICS_SQL = f"""
WITH {_LOG_PIECES},
adapted AS (
    SELECT event_time, component AS service, {_SEVERITY} AS category,
        CASE WHEN regexp_full_match(content, 'request [A-Z]+ [^ ]+ took [0-9]+ ms')
             THEN regexp_extract(content, '^request [A-Z]+ ([^ ]+) took', 1) END AS endpoint,
        CASE WHEN regexp_full_match(content, 'request [A-Z]+ [^ ]+ took [0-9]+ ms')
             THEN CAST(regexp_extract(content, ' took ([0-9]+) ms$', 1) AS DOUBLE) END AS response_time
    FROM timed WHERE event_time IS NOT NULL
),
per_service AS (
    SELECT {_MINUTE} AS window_start, service,
           CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS errors,
           CAST(count(*) AS BIGINT) AS requests, {_mean_time()} AS avg_response_time
    FROM adapted GROUP BY ALL
),
per_endpoint AS (
    SELECT {_MINUTE} AS window_start, endpoint, CAST(count(*) AS BIGINT) AS hits FROM adapted GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, service, NULL::VARCHAR AS endpoint,
       errors, NULL::BIGINT AS requests, NULL::DOUBLE AS avg_response_time, NULL::BIGINT AS hits,
       'errors_per_minute' AS metric_type, strftime(window_start, '%Y-%m-%d') AS date
FROM per_service
UNION ALL
SELECT window_start, window_start + INTERVAL 1 MINUTE, service, NULL, NULL, requests, NULL, NULL,
       'requests_per_service', strftime(window_start, '%Y-%m-%d') FROM per_service
UNION ALL
SELECT window_start, window_start + INTERVAL 1 MINUTE, service, NULL, NULL, NULL, avg_response_time, NULL,
       'avg_response_time', strftime(window_start, '%Y-%m-%d') FROM per_service
UNION ALL
SELECT window_start, window_start + INTERVAL 1 MINUTE, NULL, endpoint, NULL, NULL, NULL, hits,
       'top_endpoints', strftime(window_start, '%Y-%m-%d') FROM per_endpoint
"""

REQUEST_EVENTS_SQL = f"""
WITH {_REQUEST_EVENTS}
SELECT "timestamp", service, endpoint, category, response_time, event_time FROM events
"""

HOST_LOG_VOLUME_SQL = """
WITH newest AS (SELECT host, path, max(mtime) AS mtime FROM log_file_lines GROUP BY ALL),
lines AS (
    SELECT DISTINCT l.host, l.path, l.mtime, l.line_no, l.line
    FROM log_file_lines l JOIN newest n ON l.host = n.host AND l.path = n.path AND l.mtime = n.mtime
)
SELECT host, CAST(timezone('UTC', mtime) AS DATE) AS file_date, CAST(count(DISTINCT path) AS BIGINT) AS files,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(octet_length(encode(line))) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE starts_with(line, chr(9))) AS BIGINT) AS continuation_lines
FROM lines GROUP BY ALL
"""

FILE_SHIPPING_LAG_SQL = r"""
WITH newest AS (SELECT host, path, max(mtime) AS mtime FROM log_file_lines GROUP BY ALL),
lines AS (
    SELECT DISTINCT l.host, l.path, l.mtime, l.line_no, l.line
    FROM log_file_lines l JOIN newest n ON l.host = n.host AND l.path = n.path AND l.mtime = n.mtime
),
fields AS (
    SELECT host, path, mtime, line_no, p[2] AS month, p[3] AS day, p[4] AS clock,
           CAST(year(timezone('UTC', mtime)) AS INTEGER) AS y
    FROM (SELECT *, string_split(line, chr(9)) AS p FROM lines)
),
valid AS (
    SELECT *,
        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(month)) AS mo,
        TRY_CAST(day AS INTEGER) AS d, TRY_CAST(split_part(clock, ':', 1) AS INTEGER) AS hh,
        TRY_CAST(split_part(clock, ':', 2) AS INTEGER) AS mi, TRY_CAST(split_part(clock, ':', 3) AS INTEGER) AS ss
    FROM fields
    WHERE regexp_full_match(day, '[0-9]{1,2}') AND regexp_full_match(clock, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
),
cands AS (
    SELECT host, path, mtime, line_no, TRY(make_timestamp(y + k, mo, d, hh, mi, ss)) AS ts
    FROM valid, (VALUES (-1), (0), (1)) t(k)
    WHERE mo IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss <= 59
),
best AS (
    SELECT host, path, mtime, line_no, ts FROM cands WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY host, path, mtime, line_no
                               ORDER BY abs(epoch_us(ts) - epoch_us(mtime)), ts) = 1
),
files AS (SELECT DISTINCT host, path, mtime FROM lines),
per_file AS (
    SELECT f.host, f.path, f.mtime, count(b.ts) AS timed_lines,
           epoch_us(f.mtime) - epoch_us(max(b.ts)) AS lag
    FROM files f LEFT JOIN best b ON f.host = b.host AND f.path = b.path AND f.mtime = b.mtime
    GROUP BY f.host, f.path, f.mtime
)
SELECT host, CAST(timezone('UTC', mtime) AS DATE) AS file_date, CAST(count(*) AS BIGINT) AS files,
       CAST(count(lag) AS BIGINT) AS timed_files, CAST(sum(timed_lines) AS BIGINT) AS timed_lines,
       min(lag) / CAST(1000000 AS DOUBLE) AS min_lag_seconds,
       CAST(sum(lag) AS BIGINT) / count(lag) / CAST(1000000 AS DOUBLE) AS avg_lag_seconds,
       max(lag) / CAST(1000000 AS DOUBLE) AS max_lag_seconds
FROM per_file GROUP BY ALL
"""

ROUTE_STATUS_DAILY_SQL = f"""
WITH {_LOG_PIECES},
adapted AS (
    SELECT CAST(event_time AS DATE) AS event_date, {_SEVERITY} AS category,
        regexp_extract(content, '^request [A-Z]+ ([^ ]+) took', 1) AS endpoint,
        CAST(regexp_extract(content, ' took ([0-9]+) ms$', 1) AS DOUBLE) AS response_time
    FROM timed
    WHERE event_time IS NOT NULL AND regexp_full_match(content, 'request [A-Z]+ [^ ]+ took [0-9]+ ms')
),
routed AS (
    SELECT *, array_to_string(list_transform(string_split(split_part(endpoint, '?', 1), '/'),
            lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{{id}}' ELSE s END), '/') AS r0
    FROM adapted
)
SELECT event_date, CASE WHEN r0 <> '/' AND ends_with(r0, '/') THEN r0[1:length(r0) - 1] ELSE r0 END AS route,
       CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE category = 'ERROR') AS BIGINT) AS errors,
       CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS criticals,
       count(*) FILTER (WHERE category = 'ERROR') / count(*) AS error_share,
       count(*) FILTER (WHERE category = 'CRITICAL') / count(*) AS critical_share,
       quantile_disc(response_time, 0.95) AS p95_response_time
FROM routed GROUP BY ALL
"""

# Syslog-style lines. RE2 classes standing in for Unicode \w, \d and \s.
_UW = r"[\p{L}\p{Nd}_]"
_UD = r"\p{Nd}"
_US = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{0b}\x{0c}]"
_SYSLOG_RE = (
    f"^({_UW}+){_US}+({_UW}+){_US}+({_UD}+){_US}+({_UD}+:{_UD}+:{_UD}+){_US}+({_UW}+){_US}+"
    f"((?:{_UW}|[()])+){_US}+({_UD}+){_US}+([^\\n]*)"
)

SYSLOG_RECORDS_SQL = f"""
WITH raw AS (SELECT TRY(decode(value)) AS line FROM log_records),
matched AS (
    SELECT regexp_extract(line, '{_SYSLOG_RE}', ['id', 'month', 'day', 'clock', 'level', 'service', 'pid', 'rest'])
           AS g
    FROM raw WHERE regexp_matches(line, '{_SYSLOG_RE}')
)
SELECT
    CASE WHEN regexp_full_match(g.day, '[0-9]{{1,2}}')
          AND regexp_full_match(g.clock, '[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
          AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                            lower(g.month)) IS NOT NULL
          AND TRY_CAST(split_part(g.clock, ':', 1) AS INTEGER) <= 23
          AND TRY_CAST(split_part(g.clock, ':', 2) AS INTEGER) <= 59
          AND TRY_CAST(split_part(g.clock, ':', 3) AS INTEGER) <= 59
         THEN TRY(make_timestamp(2026,
                list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                              lower(g.month)),
                TRY_CAST(g.day AS INTEGER), TRY_CAST(split_part(g.clock, ':', 1) AS INTEGER),
                TRY_CAST(split_part(g.clock, ':', 2) AS INTEGER), TRY_CAST(split_part(g.clock, ':', 3) AS INTEGER)))
    END AS "timestamp",
    g.level AS level, g.service AS service, TRY_CAST(g.pid AS INTEGER) AS pid,
    regexp_replace(g.rest, '^{_US}+|{_US}+$', '', 'g') AS message
FROM matched
"""

SIX_FIELD_RECORDS_SQL = """
WITH raw AS (
    SELECT "partition", "offset", "timestamp" AS arrival, TRY(decode(value)) AS line FROM log_records
),
pieces AS (SELECT *, string_split(line, chr(9)) AS p FROM raw WHERE line IS NOT NULL)
SELECT timezone('UTC', arrival) AS kafka_timestamp, "partition", "offset",
       CAST(p[1] AS INTEGER) AS day, p[2] AS month, CAST(p[3] AS INTEGER) AS year,
       p[4] AS level, p[5] AS service, p[6] AS message,
       CAST(TRY(make_date(CAST(p[3] AS INTEGER),
            list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(p[2])),
            CAST(p[1] AS INTEGER))) AS DATE) AS event_date
FROM pieces
WHERE len(p) = 6 AND regexp_full_match(p[1], '[0-9]{1,2}') AND regexp_full_match(p[3], '[0-9]{4}')
"""

DAILY_CORRECTIONS_SQL = f"""
WITH {_REQUEST_EVENTS},
dated AS (
    SELECT *, CAST(event_time AS DATE) AS event_date,
           timezone('UTC', arrival) < CAST(event_time AS DATE) + INTERVAL 1 DAY AS in_time
    FROM events WHERE event_time IS NOT NULL
)
SELECT event_date, service,
       CAST(count(*) FILTER (WHERE in_time) AS BIGINT) AS requests_closed,
       CAST(count(*) AS BIGINT) AS requests_corrected,
       CAST(count(*) FILTER (WHERE in_time AND category = 'CRITICAL') AS BIGINT) AS errors_closed,
       CAST(count(*) FILTER (WHERE category = 'CRITICAL') AS BIGINT) AS errors_corrected,
       avg(response_time) FILTER (WHERE in_time) AS avg_response_time_closed,
       avg(response_time) AS avg_response_time_corrected
FROM dated GROUP BY ALL HAVING count(*) FILTER (WHERE NOT in_time) > 0
"""

DELIVERY_GAPS_SQL = """
WITH landed AS (
    SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") AS arrived FROM log_records
    UNION ALL SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") FROM request_messages
    UNION ALL SELECT DISTINCT topic, "partition", "offset", timezone('UTC', "timestamp") FROM auth_records
),
following AS (
    SELECT *, lead("offset") OVER near AS next_offset, lead(arrived) OVER near AS next_arrived
    FROM landed WINDOW near AS (PARTITION BY topic, "partition" ORDER BY "offset")
)
SELECT topic, "partition", "offset" + 1 AS first_missing, next_offset - 1 AS last_missing,
       next_offset - "offset" - 1 AS missing, arrived AS before_time, next_arrived AS after_time
FROM following WHERE next_offset > "offset" + 1
"""

# Host file lines grouped into events: a stack frame belongs to the line before it.
_LOG_EVENTS = rf"""
latest AS ({LATEST_FILE_LINES_SQL}),
written AS (
    SELECT host, path, line_no, rtrim(line, chr(13)) AS line, starts_with(line, chr(9) || 'at ') AS frame
    FROM latest WHERE rtrim(line, chr(13)) <> ''
),
grouped AS (
    SELECT *, count(*) FILTER (WHERE NOT frame) OVER (PARTITION BY host, path ORDER BY line_no) AS event FROM written
),
log_events AS (
    SELECT host, path, event, min(line_no) AS first_line, max(line_no) AS last_line,
           CAST(count(*) FILTER (WHERE frame) AS BIGINT) AS frames, string_agg(line, chr(10) ORDER BY line_no) AS text
    FROM grouped GROUP BY host, path, event
)"""

LOG_EVENTS_SQL = f"WITH {_LOG_EVENTS} SELECT * EXCLUDE (event) FROM log_events"

TRACE_HOTSPOTS_SQL = f"""
WITH {_LOG_EVENTS},
frames AS (
    SELECT host, path, event, split_part(substr(line, 5), '(', 1) AS "function",
           row_number() OVER (PARTITION BY host, path, event ORDER BY line_no) = 1 AS first
    FROM grouped WHERE frame
)
SELECT "function", CAST(count(DISTINCT (host, path, event)) AS BIGINT) AS traces,
       CAST(count(*) FILTER (WHERE first) AS BIGINT) AS first_frames, CAST(count(DISTINCT host) AS BIGINT) AS hosts
FROM frames GROUP BY ALL
"""

# Sign-ins and failed checks of the authentication topic, each distinct message once.
_SIGN_INS = _LOG_PIECES.replace("FROM log_records", "FROM (SELECT DISTINCT ON (value) * FROM auth_records)")

ACCOUNT_TAKEOVERS_SQL = f"""
WITH {_SIGN_INS}, {_AUTH},
signed_in AS (SELECT DISTINCT "user", address, event_time FROM auth WHERE kind = 'sign_in')
SELECT s."user", s.address, s.event_time AS signed_in_at, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT f."user") AS BIGINT) AS users_tried,
       CAST(count(*) FILTER (WHERE f."user" = s."user") AS BIGINT) AS own_failures
FROM signed_in s JOIN auth f ON f.kind = 'failure' AND f.address = s.address
 AND f.event_time < s.event_time AND f.event_time >= s.event_time - INTERVAL 10 MINUTE
GROUP BY ALL HAVING count(*) >= 5
"""

INCIDENT_LOG_CHANGES_SQL = f"""
WITH {_LOG_PIECES},
lines AS (SELECT component, event_id, event_time FROM timed WHERE n >= 10 AND event_time IS NOT NULL),
register AS (
    SELECT incident_id, service, timezone('UTC', opened_at) AS opened, timezone('UTC', resolved_at) AS resolved FROM incidents
),
counts AS (
    SELECT incident_id, service, event_id,
           CAST(count(*) FILTER (WHERE event_time >= opened) AS BIGINT) AS lines_during,
           CAST(count(*) FILTER (WHERE event_time < opened) AS BIGINT) AS lines_before
    FROM register JOIN lines ON component = service
     AND event_time >= opened - INTERVAL 1 DAY AND (event_time < opened OR resolved IS NULL OR event_time < resolved)
    GROUP BY ALL
),
shares AS (
    SELECT *, lines_during / nullif(sum(lines_during) OVER (PARTITION BY incident_id), 0) AS share_during,
           lines_before / nullif(sum(lines_before) OVER (PARTITION BY incident_id), 0) AS share_before
    FROM counts
)
SELECT *, share_during / nullif(share_before, 0) AS lift FROM shares
"""
