"""Reference SQL for DuckDB, used by the tests to check the Spark jobs.

Each constant computes one job's result over tables registered as views under
their own names (``ride_messages``, ``customer_behaviour``, ``word_feed``,
``feed_files``).  The SQL is written in the plain, literal form on purpose -
geohash by recursive bisection, surge through a ``lead`` window, behaviour by
ranking after the join, congestion by a window followed by ``DISTINCT`` - so it
checks the Spark rewrites independently.  A run's stamp is the greatest record
``ts`` of the ride topics, as in the jobs' default.
"""

from __future__ import annotations

# A finite decimal number, in RE2 syntax for DuckDB.
_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _number(text: str) -> str:
    t = f"regexp_replace({text}, '{_EDGES}', '', 'g')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_NUM}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def _part(text: str, i: int) -> str:
    return f"string_split(regexp_replace({text}, ':+$', ''), ':')[{i}]"


def _point_ok(text: str) -> str:
    return f"({_number(_part(text, 1))} IS NOT NULL AND {_number(_part(text, 2))} IS NOT NULL)"


# Stamp of a run: the greatest record ts.
STAMP = "(SELECT max(ts) FROM ride_messages)"
STAMP_DATE = f"CAST(timezone('UTC', {STAMP}) AS DATE)"

# Distinct ride records, parsed into location events with a geohash-6 cell
# found by bisecting the intervals bit by bit (strictly greater goes up).
_RIDE_RECORDS = """
  SELECT DISTINCT topic, partition_id, msg_offset, ts, value
  FROM ride_messages WHERE topic IN ('demanddata', 'supplydata')
"""

# Producer file lines as records: the file name stands in for the partition
# and the line number for the offset.
_FEED_RECORDS = """
  SELECT DISTINCT CASE WHEN file_name LIKE 'inbound/demand/%' THEN 'demanddata'
                       ELSE 'supplydata' END AS topic,
         file_name AS partition_id, line_no AS msg_offset, NULL::TIMESTAMPTZ AS ts, line AS value
  FROM feed_files WHERE file_name LIKE 'inbound/demand/%' OR file_name LIKE 'inbound/supply/%'
"""


def _events_cte(records: str) -> str:
    return _EVENTS_CTE_TEMPLATE.replace("__RECORDS__", records)


_EVENTS_CTE_TEMPLATE = f"""
WITH RECURSIVE
rec AS (__RECORDS__),
shaped AS (
  SELECT *, coalesce(len(f), 0) AS n_fields FROM (
    SELECT *, CASE WHEN value IS NOT NULL
                   THEN string_split(regexp_replace(value, ',+$', ''), ',') END AS f
    FROM rec)
),
parsed AS (
  SELECT *, {_number(_part('f[2]', 1))} AS lat, {_number(_part('f[2]', 2))} AS lon
  FROM shaped WHERE n_fields >= 2
),
classified AS (
  SELECT *, CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN 'event' ELSE 'rejected' END AS status
  FROM parsed
),
gh AS (
  SELECT DISTINCT lat, lon, 0 AS i, -90.0::DOUBLE AS lo_la, 90.0::DOUBLE AS hi_la,
         -180.0::DOUBLE AS lo_lo, 180.0::DOUBLE AS hi_lo, 0::BIGINT AS code
  FROM classified WHERE status = 'event'
  UNION ALL
  SELECT lat, lon, i + 1,
    CASE WHEN i % 2 = 1 AND lat > (lo_la + hi_la) / 2 THEN (lo_la + hi_la) / 2 ELSE lo_la END,
    CASE WHEN i % 2 = 1 AND NOT lat > (lo_la + hi_la) / 2 THEN (lo_la + hi_la) / 2 ELSE hi_la END,
    CASE WHEN i % 2 = 0 AND lon > (lo_lo + hi_lo) / 2 THEN (lo_lo + hi_lo) / 2 ELSE lo_lo END,
    CASE WHEN i % 2 = 0 AND NOT lon > (lo_lo + hi_lo) / 2 THEN (lo_lo + hi_lo) / 2 ELSE hi_lo END,
    code * 2 + CASE WHEN i % 2 = 0 THEN CAST(lon > (lo_lo + hi_lo) / 2 AS BIGINT)
                    ELSE CAST(lat > (lo_la + hi_la) / 2 AS BIGINT) END
  FROM gh WHERE i < 30
),
cells AS (
  SELECT lat, lon,
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) ||
    substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST((code & 31) + 1 AS INTEGER), 1) AS geoHash
  FROM gh WHERE i = 30
),
events AS (
  SELECT c.topic AS type, c.partition_id, c.msg_offset, c.ts, c.value, c.f, c.n_fields,
         c.f[1] AS id, c.f[2] AS location, c.lat, c.lon, g.geoHash
  FROM classified c JOIN cells g ON c.lat = g.lat AND c.lon = g.lon
  WHERE c.status = 'event'
),
trip_parse AS (
  SELECT *, {_point_ok('f[3]')} AS src_ok, {_point_ok('f[4]')} AS dst_ok,
         {_number(_part('f[3]', 1))} AS s_lat, {_number(_part('f[3]', 2))} AS s_lon,
         {_number(_part('f[4]', 1))} AS d_lat, {_number(_part('f[4]', 2))} AS d_lon,
         {_number('f[5]')} AS tripDuration
  FROM events WHERE type = 'supplydata' AND n_fields >= 5
),
trips AS (
  SELECT partition_id, msg_offset, ts, id AS driverId, geoHash,
         f[3] AS sourceLocation, f[4] AS destinationLocation, tripDuration,
         CASE WHEN s_lat = d_lat AND s_lon = d_lon THEN 0.0
              ELSE degrees(acos(least(greatest(
                     sin(radians(s_lat)) * sin(radians(d_lat)) +
                     cos(radians(s_lat)) * cos(radians(d_lat)) * cos(radians(s_lon - d_lon)),
                     -1.0), 1.0))) * 111.18957696e0 END AS distanceKm
  FROM trip_parse WHERE src_ok AND dst_ok
),
trips_km AS (
  SELECT *, CAST(round(distanceKm) AS BIGINT) AS distanceCovered FROM trips
)
"""

RIDE_EVENTS_CTE = _events_cte(_RIDE_RECORDS)
FEED_EVENTS_CTE = _events_cte(_FEED_RECORDS)

LOCATION_EVENTS_SQL = RIDE_EVENTS_CTE + """
SELECT type, partition_id, msg_offset, id, location, lat, lon, geoHash FROM events
"""

TRIP_REPORTS_SQL = RIDE_EVENTS_CTE + """
SELECT partition_id, msg_offset, driverId, geoHash, sourceLocation, destinationLocation,
       tripDuration, distanceCovered
FROM trips_km
"""

MESSAGE_REJECTS_KEYS_SQL = RIDE_EVENTS_CTE + """
SELECT topic, partition_id, msg_offset, value, 'location' AS stage
FROM classified WHERE status = 'rejected'
UNION ALL
SELECT type AS topic, partition_id, msg_offset, value, 'trip' AS stage
FROM trip_parse WHERE NOT (src_ok AND dst_ok)
"""

# Surge in its literal form: count per (cell, topic), pair the supply count
# onto the demand row with lead() ordered by topic name, join back, filter.
SURGE_PRICING_SQL = RIDE_EVENTS_CTE + f"""
, counts AS (SELECT geoHash, type, count(*) AS cnt FROM events GROUP BY geoHash, type),
led AS (
  SELECT *, lead(cnt, 1) OVER (PARTITION BY geoHash ORDER BY type) AS num_drivers FROM counts
)
SELECT l.geoHash, l.type AS supplyDemandType, l.cnt AS num_customers, l.num_drivers,
       CASE WHEN l.num_drivers IS NOT NULL THEN l.cnt / l.num_drivers ELSE 0.0 END
         AS surgePriceMultiplier,
       e.location AS customerLocation, e.id AS customerID,
       {STAMP} AS measuredTimestamp, {STAMP_DATE} AS asOfDate
FROM led l JOIN events e ON l.geoHash = e.geoHash AND l.type = e.type
WHERE l.type = 'demanddata'
"""

# Newest behaviour: join requests to the whole lookup table, then rank.
LATEST_BEHAVIOUR_SQL = RIDE_EVENTS_CTE + f"""
, joined AS (
  SELECT b.customerId, e.geoHash, b.buy_history, b.search_history, b.item, b.recorded_date,
         {STAMP_DATE} AS asOfDate
  FROM events e JOIN customer_behaviour b ON e.id = b.customerId
  WHERE e.type = 'demanddata'
),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY customerId ORDER BY recorded_date DESC NULLS LAST)
                 AS INTEGER) AS latestRank
  FROM joined
)
SELECT * FROM ranked WHERE latestRank = 1
"""

# Speed index from window sums over each cell's trips.
TRIP_TRAFFIC_SQL = RIDE_EVENTS_CTE + f"""
, w AS (
  SELECT *, round(sum(distanceCovered) OVER (PARTITION BY geoHash) /
                  nullif(sum(tripDuration) OVER (PARTITION BY geoHash), 0), 1) AS r
  FROM trips_km
)
SELECT destinationLocation, distanceCovered, driverId, geoHash, sourceLocation, tripDuration,
       r * 100 AS speedPerKM,
       CASE WHEN r BETWEEN 0 AND 0.3 THEN 'Heavy Traffic'
            WHEN r > 0.3 AND r <= 0.6 THEN 'Medium Traffic'
            ELSE 'Free Traffic' END AS trafficStatus,
       {STAMP} AS measuredTimestamp, {STAMP_DATE} AS asOfDate
FROM w
"""

CELL_CONGESTION_SQL = (
    "SELECT DISTINCT geoHash, trafficStatus, measuredTimestamp, asOfDate FROM ("
    + TRIP_TRAFFIC_SQL
    + ")"
)

CELL_MESSAGE_COUNTS_SQL = RIDE_EVENTS_CTE + """
SELECT geoHash, type, count(*) AS count FROM events GROUP BY geoHash, type
"""

# Tokens: no tokens for a non-empty all-space value; otherwise drop trailing
# spaces and split at every single space.
WORD_TOKENS_CTE = """
WITH lines AS (SELECT DISTINCT partition_id, msg_offset, ts, value FROM word_feed),
toks AS (
  SELECT ts, unnest(CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines WHERE value IS NOT NULL
)
"""

WORD_COUNT_SQL = WORD_TOKENS_CTE + """
SELECT word, count(*) AS count FROM toks GROUP BY word
"""

TOP_WORDS_SQL = WORD_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, count(*) AS count FROM toks GROUP BY word)
ORDER BY count DESC, word LIMIT 20
"""

# Time buckets in UTC.
_HOUR = "date_trunc('hour', timezone('UTC', ts))"
_DAY = "CAST(timezone('UTC', ts) AS DATE)"


def _window(seconds: int) -> str:
    us = seconds * 1_000_000
    return f"make_timestamp(epoch_us(ts) - (epoch_us(ts) % {us}))"


def _surge_by(scope: str) -> str:
    """Demand, supply and multiplier per (scope, cell) with demand."""
    return f"""
SELECT {scope} AS scope, geoHash,
       count(*) FILTER (WHERE type = 'demanddata') AS num_customers,
       nullif(count(*) FILTER (WHERE type = 'supplydata'), 0) AS num_drivers,
       coalesce(count(*) FILTER (WHERE type = 'demanddata')
                / nullif(count(*) FILTER (WHERE type = 'supplydata'), 0), 0.0) AS surgePriceMultiplier
FROM events GROUP BY ALL HAVING count(*) FILTER (WHERE type = 'demanddata') > 0
"""


CELL_SURGE_HOURLY_SQL = RIDE_EVENTS_CTE + f"""
SELECT scope AS hour_start, geoHash, num_customers, num_drivers, surgePriceMultiplier
FROM ({_surge_by(_HOUR)})
"""

SURGE_HOTSPOTS_TOPK_SQL = RIDE_EVENTS_CTE + f"""
SELECT * FROM (
  SELECT scope AS hour_start,
         CAST(row_number() OVER (PARTITION BY scope ORDER BY surgePriceMultiplier DESC,
                                 num_customers DESC, geoHash) AS INTEGER) AS rank,
         geoHash, num_customers, num_drivers, surgePriceMultiplier
  FROM ({_surge_by(_HOUR)})) WHERE rank <= 10
"""

SURGE_WINDOWED_SQL = RIDE_EVENTS_CTE + f"""
SELECT scope AS window_start, geoHash, num_customers, num_drivers, surgePriceMultiplier
FROM ({_surge_by(_window(6))})
"""

SURGE_PRICING_WINDOWED_SQL = RIDE_EVENTS_CTE + f"""
SELECT e.partition_id, e.msg_offset, s.scope AS window_start, e.geoHash, e.id AS customerID,
       e.location AS customerLocation, s.num_customers, s.num_drivers, s.surgePriceMultiplier
FROM events e JOIN ({_surge_by(_window(6))}) s
  ON s.scope = {_window(6).replace('ts', 'e.ts')} AND s.geoHash = e.geoHash
WHERE e.type = 'demanddata'
"""

PEAK_SURGE_PER_CELL_SQL = RIDE_EVENTS_CTE + f"""
, w AS ({_surge_by(_window(6))})
SELECT geoHash, count(*) AS windows, max(surgePriceMultiplier) AS peak_multiplier,
       min(scope) FILTER (WHERE surgePriceMultiplier = (SELECT max(surgePriceMultiplier) FROM w w2
                                                       WHERE w2.geoHash = w.geoHash)) AS peak_window,
       count(*) FILTER (WHERE num_drivers IS NULL) AS no_supply_windows
FROM w GROUP BY geoHash
"""

SURGE_ALERTS_SQL = RIDE_EVENTS_CTE + f"""
SELECT scope AS window_start, geoHash, num_customers, num_drivers, surgePriceMultiplier
FROM ({_surge_by(_window(6))}) WHERE num_drivers IS NOT NULL AND surgePriceMultiplier >= 2.0
"""

# Sliding windows by brute force: every event joined to the ten 60-second
# windows that contain it.
SURGE_SLIDING_SQL = RIDE_EVENTS_CTE + """
, ex AS (
  SELECT make_timestamp(epoch_us(ts) - (epoch_us(ts) % 6000000) - k * 6000000) AS window_start,
         geoHash, type
  FROM events, range(10) r(k)
)
SELECT window_start, geoHash,
       count(*) FILTER (WHERE type = 'demanddata') AS num_customers,
       nullif(count(*) FILTER (WHERE type = 'supplydata'), 0) AS num_drivers,
       coalesce(count(*) FILTER (WHERE type = 'demanddata')
                / nullif(count(*) FILTER (WHERE type = 'supplydata'), 0), 0.0) AS surgePriceMultiplier
FROM ex GROUP BY ALL HAVING count(*) FILTER (WHERE type = 'demanddata') > 0
"""

UNMET_DEMAND_CELLS_SQL = RIDE_EVENTS_CTE + f"""
SELECT {_HOUR} AS hour_start, geoHash, count(*) AS requests, count(DISTINCT id) AS customers
FROM events GROUP BY ALL
HAVING count(*) FILTER (WHERE type = 'supplydata') = 0
"""

SUPPLY_ONLY_CELLS_SQL = RIDE_EVENTS_CTE + f"""
SELECT {_HOUR} AS hour_start, geoHash, count(*) AS reports, count(DISTINCT id) AS drivers
FROM events GROUP BY ALL
HAVING count(*) FILTER (WHERE type = 'demanddata') = 0
"""

CUSTOMER_REQUEST_COUNTS_SQL = RIDE_EVENTS_CTE + """
SELECT id AS customerID, count(*) AS requests, count(DISTINCT geoHash) AS cells,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM events WHERE type = 'demanddata' GROUP BY id
"""

CUSTOMER_SURGE_EXPOSURE_SQL = RIDE_EVENTS_CTE + f"""
, h AS ({_surge_by(_HOUR)})
SELECT e.id AS customerID, count(*) AS requests, avg(h.surgePriceMultiplier) AS avg_multiplier,
       max(h.surgePriceMultiplier) AS max_multiplier,
       count(*) FILTER (WHERE h.num_drivers IS NULL) AS no_supply_requests
FROM events e JOIN h ON h.scope = {_HOUR.replace('ts', 'e.ts')} AND h.geoHash = e.geoHash
WHERE e.type = 'demanddata' GROUP BY e.id
"""

UNMATCHED_REQUESTS_SQL = RIDE_EVENTS_CTE + """
SELECT id AS customerID, count(*) AS requests FROM events
WHERE type = 'demanddata'
  AND id NOT IN (SELECT customerId FROM customer_behaviour WHERE customerId IS NOT NULL)
GROUP BY id
"""

DRIVER_TRIP_SUMMARY_SQL = RIDE_EVENTS_CTE + """
SELECT driverId, count(*) AS trips, sum(distanceCovered) AS distance_km, sum(tripDuration) AS duration,
       count(*) FILTER (WHERE tripDuration IS NULL) AS missing_duration,
       count(DISTINCT geoHash) AS cells
FROM trips_km GROUP BY driverId
"""

LATEST_DRIVER_POSITIONS_SQL = RIDE_EVENTS_CTE + """
SELECT driverId, ts, location, geoHash, partition_id, msg_offset FROM (
  SELECT id AS driverId, ts, location, geoHash, partition_id, msg_offset,
         row_number() OVER (PARTITION BY id ORDER BY ts DESC, partition_id DESC, msg_offset DESC) AS rn
  FROM events WHERE type = 'supplydata') WHERE rn = 1
"""

DISTINCT_CUSTOMERS_PER_CELL_SQL = RIDE_EVENTS_CTE + f"""
SELECT {_DAY} AS day, geoHash, count(*) AS requests, count(DISTINCT id) AS customers
FROM events WHERE type = 'demanddata' GROUP BY ALL
"""

DRIVER_CELL_COVERAGE_SQL = RIDE_EVENTS_CTE + f"""
SELECT {_DAY.replace('ts', 'e.ts')} AS day, e.id AS driverId, count(*) AS reports,
       count(t.msg_offset) AS trips, count(DISTINCT e.geoHash) AS cells
FROM events e LEFT JOIN trips t ON e.partition_id = t.partition_id AND e.msg_offset = t.msg_offset
WHERE e.type = 'supplydata' GROUP BY ALL
"""

CELL_COUNTS_ROLLUP_SQL = RIDE_EVENTS_CTE + """
SELECT CAST(p AS INTEGER) AS cell_length, substr(geoHash, 1, p) AS cell,
       count(*) FILTER (WHERE type = 'demanddata') AS demand,
       count(*) FILTER (WHERE type = 'supplydata') AS supply,
       coalesce(count(*) FILTER (WHERE type = 'demanddata')
                / nullif(count(*) FILTER (WHERE type = 'supplydata'), 0), 0.0) AS surgePriceMultiplier
FROM events, (VALUES (4), (5), (6)) v(p) GROUP BY ALL
"""

MESSAGE_QUALITY_DAILY_SQL = RIDE_EVENTS_CTE + f"""
SELECT {_DAY.replace('ts', 'r.ts')} AS day, r.topic, count(*) AS records,
       count(*) FILTER (WHERE coalesce(s.n_fields, 0) < 2) AS filtered,
       count(*) FILTER (WHERE c.status = 'rejected') AS rejected,
       count(*) FILTER (WHERE c.status = 'event') AS events,
       count(t.msg_offset) AS trips
FROM rec r
LEFT JOIN shaped s ON r.topic = s.topic AND r.partition_id = s.partition_id AND r.msg_offset = s.msg_offset
LEFT JOIN classified c ON r.topic = c.topic AND r.partition_id = c.partition_id AND r.msg_offset = c.msg_offset
LEFT JOIN trips t ON r.topic = 'supplydata' AND r.partition_id = t.partition_id AND r.msg_offset = t.msg_offset
GROUP BY ALL
"""

LATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT topic, partition_id, msg_offset, ts FROM ride_messages),
l AS (
  SELECT *, max(ts) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lead_ts
  FROM r
)
SELECT topic, partition_id, msg_offset, ts,
       (epoch_us(lead_ts) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM l WHERE (epoch_us(lead_ts) - epoch_us(ts)) / 1e6 > 6
"""

# Sessions in the literal form: a window over each driver's reports.
DRIVER_SESSIONS_SQL = RIDE_EVENTS_CTE + """
, s AS (
  SELECT id AS driverId, ts, geoHash,
         CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL
                OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY id ORDER BY ts)) > 1800000000
              THEN 1 ELSE 0 END AS new_session
  FROM events WHERE type = 'supplydata'
),
n AS (
  SELECT *, sum(new_session) OVER (PARTITION BY driverId ORDER BY ts, new_session DESC
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM s
)
SELECT driverId, min(ts) AS session_start, max(ts) AS session_end, count(*) AS reports,
       count(DISTINCT geoHash) AS cells
FROM n GROUP BY driverId, sid
"""


def _traffic_by(scope: str) -> str:
    return f"""
SELECT {scope} AS scope, geoHash, count(*) AS trips, sum(distanceCovered) AS distance_km,
       sum(tripDuration) AS duration,
       round(sum(distanceCovered) / nullif(sum(tripDuration), 0), 1) AS r
FROM trips_km GROUP BY ALL
"""


_CLASS = """CASE WHEN r BETWEEN 0 AND 0.3 THEN 'Heavy Traffic'
            WHEN r > 0.3 AND r <= 0.6 THEN 'Medium Traffic' ELSE 'Free Traffic' END"""

CONGESTION_DAILY_SQL = RIDE_EVENTS_CTE + f"""
SELECT scope AS day, geoHash, trips, distance_km, duration, r * 100 AS speedPerKM,
       {_CLASS} AS trafficStatus
FROM ({_traffic_by(_DAY)})
"""

CONGESTION_WINDOWED_SQL = RIDE_EVENTS_CTE + f"""
SELECT scope AS window_start, geoHash, trips, r * 100 AS speedPerKM, {_CLASS} AS trafficStatus
FROM ({_traffic_by(_window(6))})
"""

TRIP_TRAFFIC_WINDOWED_SQL = RIDE_EVENTS_CTE + f"""
, c AS ({_traffic_by(_window(6))})
SELECT t.partition_id, t.msg_offset, c.scope AS window_start, t.geoHash, t.driverId,
       t.distanceCovered, t.tripDuration, c.r * 100 AS speedPerKM,
       CASE WHEN c.r BETWEEN 0 AND 0.3 THEN 'Heavy Traffic'
            WHEN c.r > 0.3 AND c.r <= 0.6 THEN 'Medium Traffic' ELSE 'Free Traffic' END AS trafficStatus
FROM trips_km t JOIN c ON c.scope = {_window(6).replace('ts', 't.ts')} AND c.geoHash = t.geoHash
"""

CONGESTION_TRANSITIONS_SQL = RIDE_EVENTS_CTE + f"""
, h AS (SELECT scope AS hour_start, geoHash, {_CLASS} AS trafficStatus FROM ({_traffic_by(_HOUR)})),
l AS (
  SELECT *, lag(hour_start) OVER (PARTITION BY geoHash ORDER BY hour_start) AS previous_hour,
            lag(trafficStatus) OVER (PARTITION BY geoHash ORDER BY hour_start) AS previous_status
  FROM h
)
SELECT geoHash, hour_start, previous_hour, previous_status, trafficStatus
FROM l WHERE previous_hour IS NOT NULL AND previous_status <> trafficStatus
"""

TRIP_DURATION_REGRESSION_SQL = RIDE_EVENTS_CTE + """
SELECT geoHash, count(*) AS trips,
       regr_intercept(tripDuration, distanceCovered) AS intercept,
       regr_slope(tripDuration, distanceCovered) AS slope,
       CASE WHEN min(tripDuration) < max(tripDuration)
            THEN power(corr(tripDuration, distanceCovered), 2) END AS r2
FROM trips_km WHERE tripDuration IS NOT NULL GROUP BY geoHash
HAVING count(*) >= 2 AND min(distanceCovered) < max(distanceCovered)
"""

LOCATION_CELLS_SQL = RIDE_EVENTS_CTE + """
SELECT DISTINCT location, lat, lon, geoHash FROM events
"""

TRIP_DISTANCES_SQL = RIDE_EVENTS_CTE + """
SELECT partition_id, msg_offset, distanceKm FROM trips
"""

DEMAND_POSITIONS_SQL = RIDE_EVENTS_CTE + """
SELECT partition_id, msg_offset, id AS customerId, geoHash FROM events WHERE type = 'demanddata'
"""

SUPPLY_POSITIONS_SQL = RIDE_EVENTS_CTE + """
SELECT partition_id, msg_offset, id AS driverId, geoHash FROM events WHERE type = 'supplydata'
"""

BEHAVIOUR_MESSAGES_SQL = (
    "SELECT customerId AS key, search_history AS value FROM (" + LATEST_BEHAVIOUR_SQL + ")"
)

LATEST_BEHAVIOUR_SNAPSHOT_SQL = """
SELECT DISTINCT customerId, buy_history, search_history, item, recorded_date FROM (
  SELECT *, rank() OVER (PARTITION BY customerId ORDER BY recorded_date DESC NULLS LAST) AS rk
  FROM customer_behaviour WHERE customerId IS NOT NULL) WHERE rk = 1
"""

SEARCH_TERM_COUNTS_SQL = """
SELECT phrase, count(*) AS count, count(DISTINCT customerId) AS customers FROM (
  SELECT customerId, unnest(string_split(search_history, ' | ')) AS phrase
  FROM customer_behaviour WHERE search_history IS NOT NULL AND search_history <> '')
GROUP BY phrase
"""

BEHAVIOUR_QUALITY_SQL = """
SELECT 'null_customer_id' AS check_name, count(*) FILTER (WHERE customerId IS NULL) AS rows FROM customer_behaviour
UNION ALL SELECT 'padded_customer_id', count(*) FILTER (WHERE customerId LIKE ' %' OR customerId LIKE '% ') FROM customer_behaviour
UNION ALL SELECT 'leading_zero_id', count(*) FILTER (WHERE length(customerId) >= 2 AND customerId LIKE '0%') FROM customer_behaviour
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE recorded_date IS NULL) FROM customer_behaviour
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM customer_behaviour)
                                 - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_behaviour))
UNION ALL SELECT 'no_search_history', count(*) FILTER (WHERE search_history IS NULL OR search_history = '') FROM customer_behaviour
"""

WORD_COUNT_WINDOWED_SQL = WORD_TOKENS_CTE + """
SELECT make_timestamp(epoch_us(ts) - (epoch_us(ts) % 2000000)) AS window_start, word, count(*) AS count
FROM toks GROUP BY ALL
"""

# Feed-file jobs; the stamp is given as a literal by the caller.


def surge_from_files_sql(as_of_literal: str) -> str:
    return FEED_EVENTS_CTE + f"""
, counts AS (SELECT geoHash, type, count(*) AS cnt FROM events GROUP BY geoHash, type),
led AS (SELECT *, lead(cnt, 1) OVER (PARTITION BY geoHash ORDER BY type) AS num_drivers FROM counts)
SELECT l.geoHash, l.type AS supplyDemandType, l.cnt AS num_customers, l.num_drivers,
       CASE WHEN l.num_drivers IS NOT NULL THEN l.cnt / l.num_drivers ELSE 0.0 END AS surgePriceMultiplier,
       e.location AS customerLocation, e.id AS customerID,
       TIMESTAMPTZ '{as_of_literal}' AS measuredTimestamp,
       CAST(timezone('UTC', TIMESTAMPTZ '{as_of_literal}') AS DATE) AS asOfDate
FROM led l JOIN events e ON l.geoHash = e.geoHash AND l.type = e.type
WHERE l.type = 'demanddata'
"""


def traffic_from_files_sql(as_of_literal: str) -> str:
    return FEED_EVENTS_CTE + f"""
, c AS ({_traffic_by("1")})
SELECT geoHash, trips, r * 100 AS speedPerKM, {_CLASS} AS trafficStatus,
       TIMESTAMPTZ '{as_of_literal}' AS measuredTimestamp,
       CAST(timezone('UTC', TIMESTAMPTZ '{as_of_literal}') AS DATE) AS asOfDate
FROM c
"""


FEED_FILE_AUDIT_SQL = FEED_EVENTS_CTE + """
, copies AS (
  SELECT file_name, line_no, count(*) AS n FROM feed_files
  WHERE file_name LIKE 'inbound/demand/%' OR file_name LIKE 'inbound/supply/%' GROUP BY ALL
)
SELECT r.partition_id AS file_name, any_value(r.topic) AS topic, count(*) AS lines,
       max(cp.n) AS deliveries,
       count(*) FILTER (WHERE coalesce(s.n_fields, 0) < 2) AS filtered,
       count(*) FILTER (WHERE c.status = 'rejected') AS rejected,
       count(*) FILTER (WHERE c.status = 'event') AS events,
       count(t.msg_offset) AS trips
FROM rec r
JOIN copies cp ON cp.file_name = r.partition_id AND cp.line_no = r.msg_offset
LEFT JOIN shaped s ON r.partition_id = s.partition_id AND r.msg_offset = s.msg_offset
LEFT JOIN classified c ON r.partition_id = c.partition_id AND r.msg_offset = c.msg_offset
LEFT JOIN trips t ON r.partition_id = t.partition_id AND r.msg_offset = t.msg_offset
GROUP BY r.partition_id
"""

LOAD_FEED_FILES_KEYS_SQL = """
SELECT DISTINCT CASE WHEN file_name LIKE 'inbound/demand/%' THEN 'demanddata' ELSE 'supplydata' END AS topic,
       line AS value, file_name, line_no
FROM feed_files WHERE file_name LIKE 'inbound/demand/%' OR file_name LIKE 'inbound/supply/%'
"""

HOURLY_CELL_TRAFFIC_SQL = RIDE_EVENTS_CTE + f"""
SELECT scope AS hour_start, geoHash, trips, distance_km, duration, r * 100 AS speedPerKM,
       {_CLASS} AS trafficStatus
FROM ({_traffic_by(_HOUR)})
"""

FEED_REJECTS_SQL = FEED_EVENTS_CTE + """
SELECT topic, partition_id AS file_name, msg_offset AS line_no, value, 'location' AS stage
FROM classified WHERE status = 'rejected'
UNION ALL
SELECT type AS topic, partition_id, msg_offset, value, 'trip' AS stage
FROM trip_parse WHERE NOT (src_ok AND dst_ok)
"""
