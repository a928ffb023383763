"""DuckDB SQL stating the expected result of each exact query in ``queries``.

Each statement runs over the input tables registered as views under their names
(``rating_lines``, ``text_lines``, ...). The statements restate the rules
independently of the Spark code (parsing, tokenizing, tie-breaks) and serve as
the comparison in the test suite. Queries whose answer is approximate, learned or
iterative have no statement here; they are checked by their laws instead.
"""

from __future__ import annotations

TAB = "chr(9)"

# Valid comma-separated rating lines, typed.
VALID_RATINGS = f"""
valid_ratings AS (
  SELECT line_id, TRY_CAST(u AS BIGINT) AS user_id, TRY_CAST(i AS BIGINT) AS item_id,
         TRY_CAST(r AS DOUBLE) AS rating
  FROM (SELECT line_id, len(f) AS n, trim(f[1], ' ' || {TAB}) AS u, trim(f[2], ' ' || {TAB}) AS i,
               trim(f[3], ' ' || {TAB}) AS r
        FROM (SELECT line_id, string_split(line, ',') AS f FROM rating_lines))
  WHERE n >= 3
    AND regexp_full_match(u, '[+-]?[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND regexp_full_match(i, '[+-]?[0-9]+') AND TRY_CAST(i AS BIGINT) IS NOT NULL
    AND (regexp_full_match(r, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR r = 'NaN')
)"""

LIKE_LINES = """
like_lines AS (SELECT line_id, user_id, item_id FROM valid_ratings WHERE rating >= 3.0 AND NOT isnan(rating))"""

NEIGHBOR_PAIRS = """
like_set AS (SELECT DISTINCT user_id, item_id FROM like_lines),
pairs AS (
  SELECT DISTINCT a.user_id, b.user_id AS neighbor_id
  FROM like_set a JOIN like_set b ON a.item_id = b.item_id AND a.user_id <> b.user_id)"""

SUPPORT = """
support AS (
  SELECT p.user_id, l.item_id, count(*) AS support
  FROM pairs p JOIN like_lines l ON l.user_id = p.neighbor_id
  WHERE NOT EXISTS (SELECT 1 FROM like_set s WHERE s.user_id = p.user_id AND s.item_id = l.item_id)
  GROUP BY p.user_id, l.item_id)"""

TOKENS_OF_TEXT = "unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+'))"

READING_TOKENS = """
tok AS (
  SELECT line_id, source, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT *, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM reading_lines)),
cls AS (SELECT *, regexp_full_match(token, '[0-9]+') AS is_reading FROM tok),
carried AS (
  SELECT *, coalesce(last_value(CASE WHEN NOT is_reading THEN token END IGNORE NULLS)
            OVER (PARTITION BY source ORDER BY line_no, pos ROWS UNBOUNDED PRECEDING), '') AS label
  FROM cls),
readings AS (SELECT line_id, pos, source, label, TRY_CAST(token AS BIGINT) AS reading FROM carried WHERE is_reading)"""

RATED_EVENTS = """
rated AS (SELECT * FROM rating_log WHERE user_id IS NOT NULL AND rating IS NOT NULL),
eligible AS (SELECT * FROM rated WHERE rating > 0 AND NOT isnan(rating))"""

PACKED_TRIPLES = f"""
pk AS (
  SELECT line_id, list_transform(regexp_extract_all(line, '[^,]+'), lambda x: trim(x, ' ' || {TAB})) AS f
  FROM packed_lines),
pk_ok AS (
  SELECT * FROM pk
  WHERE len(f) % 3 = 0
    AND len(list_filter(list_zip(f, range(len(f))), lambda z:
        CASE WHEN z[2] % 3 = 2 THEN NOT (regexp_full_match(z[1], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') OR z[1] = 'NaN')
             ELSE NOT (regexp_full_match(z[1], '[+-]?[0-9]+') AND TRY_CAST(z[1] AS BIGINT) IS NOT NULL) END)) = 0),
triples AS (
  SELECT line_id, CAST(k AS INTEGER) AS pos, TRY_CAST(f[3*k+1] AS BIGINT) AS user_id,
         TRY_CAST(f[3*k+2] AS BIGINT) AS item_id, TRY_CAST(f[3*k+3] AS DOUBLE) AS rating,
         f[3*k+1] AS ut, f[3*k+2] AS it, f[3*k+3] AS rt
  FROM (SELECT line_id, f, unnest(range(len(f) // 3)) AS k FROM pk_ok))"""

VALID_INTERACTIONS = """
inter AS (
  SELECT line_id, f[1] AS user_id, TRY_CAST(trim(f[2], ' ') AS BIGINT) AS item_id
  FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM interaction_lines)
  WHERE len(f) >= 2 AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2], ' ') AS BIGINT) IS NOT NULL)"""

WORD_COUNTS = f"SELECT token AS word, count(*) AS n FROM (SELECT {TOKENS_OF_TEXT} AS token FROM text_lines) GROUP BY token"

TOKENS = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT line_id, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM text_lines)"""

DOCUMENT_WORD_COUNTS = """
SELECT token AS word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(text, '[^ \\t\\n\\r\\f]+')) AS token FROM documents WHERE text IS NOT NULL)
GROUP BY token"""

WORD_COUNTS_PER_SOURCE = f"""
SELECT source, token AS word, count(*) AS n FROM (SELECT source, {TOKENS_OF_TEXT} AS token FROM text_lines)
GROUP BY source, token"""

TOP_HUNDRED_WORDS = f"""
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rank
FROM ({WORD_COUNTS}) ORDER BY n DESC, word LIMIT 100"""

WORDS_IN_BYTE_ORDER = f"SELECT word, n, row_number() OVER (ORDER BY word) AS position FROM ({WORD_COUNTS})"

TOKEN_CLASSES = """
SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token,
       regexp_full_match(unnest(t), '[0-9]+') AS is_reading
FROM (SELECT line_id, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM reading_lines)"""

LABELED_READINGS = f"WITH {READING_TOKENS} SELECT line_id, pos, label, reading FROM readings"

MAX_BY_LABEL = f"WITH {READING_TOKENS} SELECT label, max(reading) AS max_reading FROM readings GROUP BY label"

MAX_BY_LABEL_SIGNED = """
WITH tok AS (
  SELECT source, line_no, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT *, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM reading_lines)),
cls AS (SELECT *, regexp_full_match(token, '[+-]?[0-9]+') AS is_reading FROM tok),
carried AS (
  SELECT *, coalesce(last_value(CASE WHEN NOT is_reading THEN token END IGNORE NULLS)
            OVER (PARTITION BY source ORDER BY line_no, pos ROWS UNBOUNDED PRECEDING), '') AS label
  FROM cls)
SELECT label, max(TRY_CAST(token AS BIGINT)) AS max_reading FROM carried WHERE is_reading GROUP BY label"""

MAX_BY_LABEL_PER_LINE = """
WITH tok AS (
  SELECT line_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
  FROM (SELECT *, regexp_extract_all(line, '[^ \\t\\n\\r\\f]+') AS t FROM reading_lines)),
cls AS (SELECT *, regexp_full_match(token, '[0-9]+') AS is_reading FROM tok),
carried AS (
  SELECT *, coalesce(last_value(CASE WHEN NOT is_reading THEN token END IGNORE NULLS)
            OVER (PARTITION BY line_id ORDER BY pos ROWS UNBOUNDED PRECEDING), '') AS label
  FROM cls)
SELECT label, max(TRY_CAST(token AS BIGINT)) AS max_reading FROM carried WHERE is_reading GROUP BY label"""

READING_STATS_PER_LABEL = f"""
WITH {READING_TOKENS}
SELECT label, count(*) AS readings, min(reading) AS min_reading, max(reading) AS max_reading FROM readings GROUP BY label"""

MAX_READING_PER_SOURCE = f"""
WITH {READING_TOKENS} SELECT source, label, max(reading) AS max_reading FROM readings GROUP BY source, label"""

PARSED_RATING_LINES = f"""
WITH {VALID_RATINGS}
SELECT l.line_id, v.line_id IS NOT NULL AS valid, v.user_id, v.item_id, v.rating
FROM rating_lines l LEFT JOIN valid_ratings v ON v.line_id = l.line_id"""

LIKE_ROWS = f"WITH {VALID_RATINGS}, {LIKE_LINES} SELECT line_id, user_id, item_id FROM like_lines"

RATING_USERS = f"WITH {VALID_RATINGS} SELECT DISTINCT user_id FROM valid_ratings"

LIKED_ITEMS_BY_USER = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}
SELECT user_id, list(item_id ORDER BY item_id) AS item_ids FROM like_lines GROUP BY user_id"""

NEIGHBORS = f"WITH {VALID_RATINGS}, {LIKE_LINES}, {NEIGHBOR_PAIRS} SELECT user_id, neighbor_id FROM pairs"

NEIGHBOR_SHARED_ITEMS = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}, {NEIGHBOR_PAIRS}
SELECT a.user_id, b.user_id AS neighbor_id, count(*) AS shared
FROM like_set a JOIN like_set b ON a.item_id = b.item_id AND a.user_id <> b.user_id
GROUP BY a.user_id, b.user_id"""

CANDIDATES = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}, {NEIGHBOR_PAIRS}
SELECT p.user_id, p.neighbor_id, l.item_id FROM pairs p JOIN like_lines l ON l.user_id = p.neighbor_id"""

RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}, {NEIGHBOR_PAIRS}
SELECT p.user_id, l.item_id FROM pairs p JOIN like_lines l ON l.user_id = p.neighbor_id
WHERE NOT EXISTS (SELECT 1 FROM like_set s WHERE s.user_id = p.user_id AND s.item_id = l.item_id)"""

RECOMMENDATION_SUPPORT = f"WITH {VALID_RATINGS}, {LIKE_LINES}, {NEIGHBOR_PAIRS}, {SUPPORT} SELECT * FROM support"

RECOMMENDATIONS_FOR_TARGETS = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}, {NEIGHBOR_PAIRS}
SELECT p.user_id, l.item_id FROM pairs p JOIN like_lines l ON l.user_id = p.neighbor_id
WHERE p.user_id % 100 = 0
  AND NOT EXISTS (SELECT 1 FROM like_set s WHERE s.user_id = p.user_id AND s.item_id = l.item_id)"""

TOP_TEN_RECOMMENDATIONS = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}, {NEIGHBOR_PAIRS}, {SUPPORT}
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY support DESC, item_id) AS rank FROM support)
WHERE rank <= 10"""

TOP_TEN_RECOMMENDED_TITLES = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}, {NEIGHBOR_PAIRS}, {SUPPORT},
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY support DESC, item_id) AS rank
                       FROM support) WHERE rank <= 10)
SELECT t.user_id, t.item_id, m.title, t.support, t.rank FROM top t LEFT JOIN movies m ON m.item_id = t.item_id"""

ITEM_PAIR_CO_LIKES = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}, like_set AS (SELECT DISTINCT user_id, item_id FROM like_lines)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS users
FROM like_set a JOIN like_set b ON a.user_id = b.user_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id"""

TOP_TEN_SIMILAR_ITEMS = f"""
WITH {VALID_RATINGS}, {LIKE_LINES}, like_set AS (SELECT DISTINCT user_id, item_id FROM like_lines),
co AS (SELECT a.item_id, b.item_id AS similar_id, count(*) AS co
       FROM like_set a JOIN like_set b ON a.user_id = b.user_id AND a.item_id <> b.item_id
       GROUP BY a.item_id, b.item_id)
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY co DESC, similar_id) AS rank FROM co)
WHERE rank <= 10"""

ITEM_POPULARITY = f"""
WITH {VALID_RATINGS}
SELECT item_id, count(DISTINCT user_id) AS raters, count(*) AS ratings,
       count(*) FILTER (WHERE rating >= 3.0 AND NOT isnan(rating)) AS likes,
       max(rating) FILTER (WHERE rating > 0 AND NOT isnan(rating)) AS best,
       avg(rating) FILTER (WHERE NOT isnan(rating)) AS mean_rating
FROM valid_ratings GROUP BY item_id"""

USER_ACTIVITY = f"""
WITH {VALID_RATINGS}
SELECT user_id, count(*) AS ratings, count(DISTINCT item_id) AS items,
       count(*) FILTER (WHERE rating >= 3.0 AND NOT isnan(rating)) AS likes
FROM valid_ratings GROUP BY user_id"""

RATING_VALUE_COUNTS = f"WITH {VALID_RATINGS} SELECT rating, count(*) AS lines FROM valid_ratings GROUP BY rating"

REPEATED_RATINGS = f"""
WITH {VALID_RATINGS}
SELECT user_id, item_id, rating, count(*) AS copies FROM valid_ratings GROUP BY user_id, item_id, rating
HAVING count(*) >= 2"""

PACKED_RATING_TRIPLES = f"WITH {PACKED_TRIPLES} SELECT line_id, pos, user_id, item_id, rating FROM triples"

VALID_INTERACTION_ROWS = f"WITH {VALID_INTERACTIONS} SELECT line_id, user_id, item_id FROM inter"

USERS_OF_EACH_ITEM = f"""
WITH {VALID_INTERACTIONS} SELECT item_id, list(user_id ORDER BY user_id) AS user_ids FROM inter GROUP BY item_id"""

LINES_AND_USERS_PER_ITEM = f"""
WITH {VALID_INTERACTIONS} SELECT item_id, count(*) AS lines, count(DISTINCT user_id) AS users FROM inter GROUP BY item_id"""

LATEST_STARS = """
WITH t AS (
  SELECT line_id, f[1] AS user_id, TRY_CAST(trim(f[2], ' ') AS BIGINT) AS item_id,
         TRY_CAST(trim(f[3], ' ') AS BIGINT) AS stars, TRY_CAST(trim(f[4], ' ') AS BIGINT) AS epoch
  FROM (SELECT line_id, string_split(line, chr(9)) AS f FROM interaction_lines)
  WHERE len(f) >= 4
    AND regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(f[2], ' ') AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(f[3], ' ') AS BIGINT) IS NOT NULL
    AND regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(f[4], ' ') AS BIGINT) IS NOT NULL)
SELECT user_id, item_id, stars, make_timestamp(epoch * 1000000) AS rated_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY epoch DESC, line_id DESC) AS rn FROM t)
WHERE rn = 1"""

BEST_ITEM_PER_USER = f"""
WITH {RATED_EVENTS}
SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rn FROM eligible)
WHERE rn = 1"""

BEST_SINGLE_RATING = f"""
WITH {RATED_EVENTS} SELECT user_id, item_id, rating FROM eligible ORDER BY rating DESC, user_id, item_id LIMIT 1"""

RUNNING_BEST = f"""
WITH {RATED_EVENTS},
per_user AS (
  SELECT u.user_id, b.best
  FROM (SELECT DISTINCT user_id FROM rated) u
  LEFT JOIN (SELECT user_id, min({{'r': -rating, 'u': user_id, 'i': item_id}}) AS best FROM eligible GROUP BY user_id) b
  USING (user_id)),
run AS (SELECT user_id, min(best) OVER (ORDER BY user_id ROWS UNBOUNDED PRECEDING) AS b FROM per_user)
SELECT user_id, b.i AS item_id, -b.r AS rating FROM run"""

TOP_TEN_ITEMS = f"""
WITH {RATED_EVENTS}
SELECT item_id, rating, row_number() OVER (ORDER BY rating DESC, item_id) AS rank
FROM (SELECT item_id, max(rating) AS rating FROM eligible GROUP BY item_id)
ORDER BY rating DESC, item_id LIMIT 10"""

TOP_TEN_ITEMS_PER_USER = f"""
WITH {RATED_EVENTS}
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rank
  FROM (SELECT user_id, item_id, max(rating) AS rating FROM eligible GROUP BY user_id, item_id))
WHERE rank <= 10"""

TOP_TEN_ITEMS_WITH_TITLES = f"""
WITH {RATED_EVENTS},
top AS (SELECT item_id, rating, row_number() OVER (ORDER BY rating DESC, item_id) AS rank
        FROM (SELECT item_id, max(rating) AS rating FROM eligible GROUP BY item_id)
        ORDER BY rating DESC, item_id LIMIT 10)
SELECT t.item_id, m.title, t.rating, t.rank FROM top t LEFT JOIN movies m ON m.item_id = t.item_id"""

TOP_TEN_ITEMS_PER_GENRE = """
WITH liking AS (
  SELECT item_id, count(DISTINCT event_id) AS likes FROM rating_log
  WHERE user_id IS NOT NULL AND rating IS NOT NULL AND rating >= 3.0 AND NOT isnan(rating) GROUP BY item_id),
g AS (SELECT DISTINCT item_id, unnest(genres) AS genre FROM movies)
SELECT genre, item_id, likes, rank FROM (
  SELECT g.genre, l.item_id, l.likes, row_number() OVER (PARTITION BY g.genre ORDER BY l.likes DESC, l.item_id) AS rank
  FROM liking l JOIN g ON g.item_id = l.item_id)
WHERE rank <= 10"""

EVENTS_OF_UNKNOWN_ITEMS = """
SELECT DISTINCT event_id, user_id, item_id, ingested_at FROM rating_log r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = r.item_id)"""

DAILY_EVENT_COUNTS = """
WITH e AS (SELECT DISTINCT * FROM rating_log WHERE rated_at IS NOT NULL)
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS events, count(DISTINCT user_id) AS users,
       avg(rating) FILTER (WHERE NOT isnan(rating)) AS mean_rating
FROM e GROUP BY 1"""

MONTHLY_ITEM_RATINGS = """
WITH e AS (SELECT DISTINCT * FROM rating_log WHERE rated_at IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
SELECT item_id, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month, count(*) AS ratings, avg(rating) AS mean_rating
FROM e GROUP BY 1, 2"""

RATING_SESSIONS = """
WITH e AS (SELECT DISTINCT * FROM rating_log WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
b AS (SELECT *, coalesce(rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE, true) AS begins
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY rated_at, begins DESC, event_id ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
       (epoch_us(max(rated_at)) - epoch_us(min(rated_at))) / 1e6 AS length_seconds, count(*) AS events
FROM s GROUP BY user_id, session"""

LINES_WITHOUT_READING = r"""
WITH l AS (SELECT *, len(list_filter(regexp_extract_all(line, '[^ \t\n\r\f]+'), lambda t: regexp_full_match(t, '[0-9]+'))) = 0 AS silent FROM reading_lines),
n AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY line_no, line_id)
              - row_number() OVER (PARTITION BY source, silent ORDER BY line_no, line_id) AS gap FROM l)
SELECT arg_min(line_id, (line_no, line_id)) AS first_line_id, source, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS lines
FROM n WHERE silent GROUP BY source, gap"""

READINGS_BEYOND_QUARTILES = f"""
WITH {READING_TOKENS},
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY reading) AS i, count(*) OVER (PARTITION BY label) AS n
      FROM readings WHERE reading IS NOT NULL),
q AS (SELECT label, CAST(min(reading) FILTER (WHERE i = ceil(n / 4)) AS DOUBLE) AS q1,
             CAST(min(reading) FILTER (WHERE i = ceil(3 * n / 4)) AS DOUBLE) AS q3 FROM r GROUP BY label),
b AS (SELECT label, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT line_id, pos, label, reading, low, high FROM r JOIN b USING (label) WHERE reading < low OR reading > high"""

TEN_KEYWORDS_PER_DOCUMENT = r"""
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents),
o AS (SELECT doc_id, word, count(*) AS occurrences FROM t GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM o GROUP BY word),
s AS (SELECT doc_id, word, occurrences, round(occurrences * ln((SELECT count(DISTINCT doc_id) FROM o) / df), 6) AS score FROM o JOIN d USING (word))
SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank FROM s QUALIFY rank <= 10"""

FORESEEN_LIKES = """
WITH u AS (SELECT *, rated_at < TIMESTAMPTZ '2026-11-01 00:00:00+00' AS early FROM rating_log
           WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)),
c AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY early, user_id, item_id ORDER BY rated_at DESC, ingested_at DESC, event_id DESC) = 1),
p AS (SELECT user_id, item_id FROM c WHERE early AND rating >= 3),
h AS (SELECT user_id, item_id FROM c WHERE NOT early AND rating >= 3 AND user_id IN (SELECT user_id FROM p)
      EXCEPT SELECT user_id, item_id FROM p),
n AS (SELECT DISTINCT a.user_id, b.user_id AS neighbor_id FROM p a JOIN p b USING (item_id)
      WHERE a.user_id <> b.user_id AND a.user_id IN (SELECT user_id FROM h)),
s AS (SELECT n.user_id, p.item_id, count(*) AS support FROM n JOIN p ON p.user_id = n.neighbor_id GROUP BY ALL),
r AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY support DESC, item_id) AS rank
      FROM s ANTI JOIN p USING (user_id, item_id)),
g AS (SELECT rank, h.user_id IS NOT NULL AS hit FROM r LEFT JOIN h USING (user_id, item_id)),
t AS (SELECT k, (SELECT count(*) FROM h) AS held_out, count(rank) AS recommended, count(*) FILTER (WHERE hit) AS hits
      FROM range(1, 11) x(k) LEFT JOIN g ON rank <= k GROUP BY k)
SELECT *, hits / nullif(recommended, 0) AS precision, hits / nullif(held_out, 0) AS recall FROM t"""

EVENT_PROBLEMS = """
WITH e AS (SELECT DISTINCT * FROM rating_log),
p AS (
  SELECT event_id, 'null_user' AS problem FROM e WHERE user_id IS NULL
  UNION ALL SELECT event_id, 'null_rating' FROM e WHERE rating IS NULL
  UNION ALL SELECT event_id, 'nan_rating' FROM e WHERE isnan(rating)
  UNION ALL SELECT event_id, 'null_rated_at' FROM e WHERE rated_at IS NULL
  UNION ALL SELECT event_id, 'legacy' FROM e WHERE rated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
  UNION ALL SELECT event_id, 'late' FROM e WHERE ingested_at > rated_at + INTERVAL 1 HOUR
  UNION ALL SELECT event_id, 'unknown_item' FROM e WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.item_id = e.item_id))
SELECT event_id, problem FROM p"""

CURRENT_RATINGS = """
SELECT user_id, item_id, rating, rated_at, event_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY rated_at DESC, ingested_at DESC, event_id DESC) AS rn
  FROM rating_log WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
WHERE rn = 1"""

RATING_PERIODS = """
SELECT user_id, item_id, rated_at AS valid_from, lead(rated_at) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS valid_to, rating, event_id
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id, rated_at ORDER BY ingested_at DESC, event_id DESC) AS rn
  FROM rating_log WHERE user_id IS NOT NULL AND rated_at IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
WHERE rn = 1"""

FILES_UNDER_LANDING = """
SELECT DISTINCT path, octet_length(content) AS length, content FROM raw_files
WHERE starts_with(path, 'hdfs://namenode.example.invalid:8020/landing/')"""

FILE_ROWS = "SELECT path, octet_length(content) AS length, content FROM raw_files"

CATALOG_LINES = """
SELECT row_number() OVER (ORDER BY item_id) AS line_no,
       CASE WHEN title IS NULL THEN CAST(item_id AS VARCHAR) ELSE CAST(item_id AS VARCHAR) || chr(9) || title END AS line
FROM movies"""

UNPACKED_LINES = f"WITH {PACKED_TRIPLES} SELECT line_id, pos, ut || ',' || it || ',' || rt AS line FROM triples"

PACKED_TOP_TEN_PER_USER = f"""
WITH {PACKED_TRIPLES},
el AS (SELECT * FROM triples WHERE rating > 0 AND NOT isnan(rating))
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rank
  FROM (SELECT user_id, item_id, max(rating) AS rating FROM el GROUP BY user_id, item_id))
WHERE rank <= 10"""

PACKED_TOP_TEN_ITEMS = f"""
WITH {PACKED_TRIPLES},
el AS (SELECT * FROM triples WHERE rating > 0 AND NOT isnan(rating))
SELECT item_id, rating, row_number() OVER (ORDER BY rating DESC, item_id) AS rank
FROM (SELECT item_id, max(rating) AS rating FROM el GROUP BY item_id) ORDER BY rating DESC, item_id LIMIT 10"""

PACKED_RUNNING_BEST = f"""
WITH {PACKED_TRIPLES},
el AS (SELECT * FROM triples WHERE rating > 0 AND NOT isnan(rating)),
per_user AS (
  SELECT u.user_id, b.best FROM (SELECT DISTINCT user_id FROM triples) u
  LEFT JOIN (SELECT user_id, min({{'r': -rating, 'u': user_id, 'i': item_id}}) AS best FROM el GROUP BY user_id) b
  USING (user_id)),
run AS (SELECT user_id, min(best) OVER (ORDER BY user_id ROWS UNBOUNDED PRECEDING) AS b FROM per_user)
SELECT user_id, b.i AS item_id, -b.r AS rating FROM run"""

BEST_ITEM_PER_USER_FROM_LINES = f"""
WITH {VALID_RATINGS}
SELECT user_id, item_id, rating FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, item_id) AS rn
  FROM valid_ratings WHERE rating > 0 AND NOT isnan(rating))
WHERE rn = 1"""

BEST_RATING_FROM_LINES = f"""
WITH {VALID_RATINGS}
SELECT user_id, item_id, rating FROM valid_ratings WHERE rating > 0 AND NOT isnan(rating)
ORDER BY rating DESC, user_id, item_id LIMIT 1"""

VALID_RATING_ROWS = f"WITH {VALID_RATINGS} SELECT line_id, user_id, item_id, rating FROM valid_ratings"

UNIQUE_EVENTS = "SELECT DISTINCT * FROM rating_log"

USER_FIRST_ARRIVALS = """
SELECT user_id, count(DISTINCT event_id) AS events, min(ingested_at) AS first_ingested_at
FROM rating_log WHERE user_id IS NOT NULL GROUP BY user_id"""

HOURLY_ON_TIME_EVENTS = """
WITH e AS (SELECT DISTINCT * FROM rating_log WHERE rated_at IS NOT NULL),
w AS (SELECT *, date_trunc('hour', rated_at) AS ws FROM e)
SELECT ws AS window_start, count(*) AS events, avg(rating) FILTER (WHERE NOT isnan(rating)) AS mean_rating
FROM w WHERE ingested_at <= ws + INTERVAL 3 HOUR GROUP BY ws"""

CURRENT_LIKE_SUPPORT = f"""
WITH cur AS ({CURRENT_RATINGS}),
like_set AS (SELECT DISTINCT user_id, item_id FROM cur WHERE rating >= 3.0),
pairs AS (SELECT DISTINCT a.user_id, b.user_id AS neighbor_id
          FROM like_set a JOIN like_set b ON a.item_id = b.item_id AND a.user_id <> b.user_id)
SELECT p.user_id, l.item_id, count(*) AS support
FROM pairs p JOIN like_set l ON l.user_id = p.neighbor_id
WHERE NOT EXISTS (SELECT 1 FROM like_set s WHERE s.user_id = p.user_id AND s.item_id = l.item_id)
GROUP BY p.user_id, l.item_id"""

EARLIER_RATINGS = """
WITH dated AS (SELECT DISTINCT event_id, user_id, item_id, rated_at, CASE WHEN NOT isnan(rating) THEN rating END AS r FROM rating_log WHERE rated_at IS NOT NULL)
SELECT event_id,
    count(r) OVER of_item AS item_ratings, avg(r) OVER of_item AS item_mean,
    CASE WHEN user_id IS NULL THEN 0 ELSE count(r) OVER of_user END AS user_ratings,
    CASE WHEN user_id IS NOT NULL THEN avg(r) OVER of_user END AS user_mean
FROM dated
WINDOW of_item AS (PARTITION BY item_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
    of_user AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

TITLES_IN_LINES = r"""
WITH phrases AS (
    SELECT item_id, list_transform(regexp_extract_all(regexp_replace(title, '\([0-9]{4}\)[^\p{L}\p{M}\p{N}]*$', ''), '[\p{L}\p{M}\p{N}]+'), lambda x: lower(x)) AS words FROM movies
), lines AS (
    SELECT line_id, list_transform(regexp_extract_all(line, '[\p{L}\p{M}\p{N}]+'), lambda x: lower(x)) AS words FROM text_lines
), starts AS (SELECT line_id, words, unnest(range(len(words))) AS pos FROM lines)
SELECT line_id, CAST(pos AS INTEGER) AS pos, item_id
FROM starts JOIN phrases ON starts.words[pos + 1] = phrases.words[1] AND starts.words[pos + 1 : pos + len(phrases.words)] = phrases.words
"""

EXPECTED: dict[str, str] = {
    "tokenize": TOKENS,
    "word_count": WORD_COUNTS,
    "document_word_count": DOCUMENT_WORD_COUNTS,
    "word_count_per_source": WORD_COUNTS_PER_SOURCE,
    "top_words": TOP_HUNDRED_WORDS,
    "sort_by_key": WORDS_IN_BYTE_ORDER,
    "parse_ratings": PARSED_RATING_LINES,
    "filter_likes": LIKE_ROWS,
    "distinct_users": RATING_USERS,
    "likes_by_user": LIKED_ITEMS_BY_USER,
    "co_like_neighbors": NEIGHBORS,
    "neighbor_overlap": NEIGHBOR_SHARED_ITEMS,
    "neighbor_candidates": CANDIDATES,
    "recommend": RECOMMENDATIONS,
    "recommend_collapsed": RECOMMENDATION_SUPPORT,
    "recommend_for_users": RECOMMENDATIONS_FOR_TARGETS,
    "top_recommendations_per_user": TOP_TEN_RECOMMENDATIONS,
    "recommended_titles": TOP_TEN_RECOMMENDED_TITLES,
    "item_co_likes": ITEM_PAIR_CO_LIKES,
    "similar_items": TOP_TEN_SIMILAR_ITEMS,
    "parse_packed_ratings": PACKED_RATING_TRIPLES,
    "parse_interactions": VALID_INTERACTION_ROWS,
    "users_by_item": USERS_OF_EACH_ITEM,
    "item_user_counts": LINES_AND_USERS_PER_ITEM,
    "interaction_latest_rating": LATEST_STARS,
    "best_item_per_user": BEST_ITEM_PER_USER,
    "best_rating": BEST_SINGLE_RATING,
    "running_best_item": RUNNING_BEST,
    "top_items": TOP_TEN_ITEMS,
    "top_items_per_user": TOP_TEN_ITEMS_PER_USER,
    "top_items_with_titles": TOP_TEN_ITEMS_WITH_TITLES,
    "top_items_per_genre": TOP_TEN_ITEMS_PER_GENRE,
    "unknown_item_ratings": EVENTS_OF_UNKNOWN_ITEMS,
    "daily_rating_counts": DAILY_EVENT_COUNTS,
    "item_rating_trend": MONTHLY_ITEM_RATINGS,
    "user_rating_sessions": RATING_SESSIONS,
    "document_keywords": TEN_KEYWORDS_PER_DOCUMENT,
    "rating_context": EARLIER_RATINGS,
    "title_mentions_job": TITLES_IN_LINES,
    "rating_log_validation": EVENT_PROBLEMS,
    "rating_log_upsert": CURRENT_RATINGS,
    "rating_history_job": RATING_PERIODS,
    "read_files": FILES_UNDER_LANDING,
    "file_snapshot_job": FILE_ROWS,
    "write_key_values": CATALOG_LINES,
    "word_frequency_job": WORD_COUNTS,
    "max_reading_job": MAX_BY_LABEL,
    "best_item_per_user_job": BEST_ITEM_PER_USER_FROM_LINES,
    "best_rating_job": BEST_RATING_FROM_LINES,
    "top_ten_per_user_job": PACKED_TOP_TEN_PER_USER,
    "running_best_job": PACKED_RUNNING_BEST,
    "top_ten_items_job": PACKED_TOP_TEN_ITEMS,
    "users_of_item_job": USERS_OF_EACH_ITEM,
    "recommendation_job": RECOMMENDATIONS,
    "unpack_ratings_job": UNPACKED_LINES,
    "ratings_ingest": VALID_RATING_ROWS,
    "packed_ratings_ingest": PACKED_RATING_TRIPLES,
    "interactions_ingest": VALID_INTERACTION_ROWS,
}
