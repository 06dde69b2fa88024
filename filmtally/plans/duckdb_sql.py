"""DuckDB SQL that states what the jobs return, written independently of the
Spark code, for tests that compare the two over the same landed tables
(registered as views under their table names).

Every statement starts from the same chain of cleaning steps
(``CLEAN_TABLES``) and ends with the select of one job.
"""

from __future__ import annotations

# White space as Python's str.isspace() knows it (RE2 syntax).
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_INT = rf"^{_WS}*([+-]?[0-9]+){_WS}*$"
_DEC = rf"^{_WS}*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}*$"
_SPECIAL = rf"^{_WS}*([+-]?)((?i:nan|inf|infinity)){_WS}*$"


def _int(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{_INT}') THEN TRY_CAST(regexp_extract({x}, '{_INT}', 1) AS BIGINT) END)"


def _dec(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '{_SPECIAL}') THEN "
        f"(CASE WHEN lower(regexp_extract({x}, '{_SPECIAL}', 2)) = 'nan' THEN 'nan'::DOUBLE "
        f"WHEN regexp_extract({x}, '{_SPECIAL}', 1) = '-' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) "
        f"WHEN regexp_matches({x}, '{_DEC}') THEN TRY_CAST(regexp_extract({x}, '{_DEC}', 1) AS DOUBLE) END)"
    )


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _mean(x: str) -> str:
    """Mean rounded half up to 4 places, exact for values with at most 4
    decimals: floor((2 S + n) / 2n) on sums in units of 1e-4."""
    s = f"sum(round({x} * 10000)::BIGINT)"
    n = f"count({x})"
    return f"(CASE WHEN {n} > 0 THEN ((2 * {s} + {n}) // (2 * {n})) / 10000.0 END)"


def _mean_of(units: str, n: str) -> str:
    return f"(CASE WHEN {n} > 0 THEN ((2 * {units} + {n}) // (2 * {n})) / 10000.0 END)"


_LATIN1 = (
    "coalesce(list_aggregate(list_transform(range(0, octet_length(line)::BIGINT), "
    "lambda i: chr(('0x' || substr(hex(line), (2 * i + 1)::INT, 2))::INTEGER)), 'string_agg', ''), '')"
)

CLEAN_TABLES = f"""
WITH
rating_split AS (
  SELECT file_name, line_no, line, arrived_at,
         string_split(regexp_replace(coalesce(line, ''), '\\r$', ''), chr(9)) AS p
  FROM rating_lines),
rating_fields AS (
  SELECT file_name, line_no, line, arrived_at,
         {_int('p[1]')} AS user_id, {_int('p[2]')} AS movie_id,
         {_dec('p[3]')} AS rating, {_int('p[4]')} AS ts
  FROM rating_split),
rating_read AS (
  SELECT *, (user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
             AND ts IS NOT NULL) AS readable
  FROM rating_fields),
parsed_ratings AS (
  SELECT user_id, movie_id, rating, ts FROM rating_read WHERE readable),
user_split AS (
  SELECT string_split(regexp_replace(coalesce(line, ''), '\\r$', ''), '|') AS p FROM user_lines),
parsed_users AS (
  SELECT * FROM (
    SELECT {_int('p[1]')} AS user_id, {_int('p[2]')} AS age, p[3] AS gender,
           p[4] AS occupation, p[5] AS zip
    FROM user_split WHERE len(p) >= 5)
  WHERE user_id IS NOT NULL AND age IS NOT NULL),
clean_users AS (
  SELECT user_id, age, gender, occupation, zip FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY age, gender, occupation, zip) AS rn
    FROM parsed_users WHERE user_id >= 1 AND age > 0)
  WHERE rn = 1),
movie_text AS (
  SELECT file_name, line_no, {_LATIN1} AS text FROM movie_lines),
movie_split AS (
  SELECT string_split(regexp_replace(text, '\\r$', ''), '|') AS p FROM movie_text),
movie_parsed_all AS (
  SELECT {_int('p[1]')} AS movie_id, p[2] AS title, p FROM movie_split WHERE len(p) >= 2),
parsed_movies AS (
  SELECT movie_id, title, p FROM movie_parsed_all WHERE movie_id IS NOT NULL),
clean_movies AS (
  SELECT movie_id, min(title) AS title FROM parsed_movies WHERE movie_id >= 1 GROUP BY movie_id),
movie_flags AS (
  SELECT movie_id, title, p,
         list_filter(range(0, 19), lambda i: len(p) >= 6 + i AND {_trim('p[6 + i]')} = '1') AS set_flags
  FROM parsed_movies WHERE movie_id >= 1),
genre_rows AS (
  SELECT f.movie_id, g.genre, f.title
  FROM (SELECT movie_id, title, unnest(set_flags) AS flag_index FROM movie_flags) f
  JOIN genre_labels g ON g.flag_index = f.flag_index
  UNION ALL
  SELECT movie_id, 'unknown' AS genre, title FROM movie_flags
  WHERE len(p) >= 24 AND len(set_flags) = 0),
movie_genres AS (
  SELECT movie_id, genre, min(title) AS title FROM genre_rows GROUP BY movie_id, genre),
valid_ratings AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM parsed_ratings
  WHERE NOT isnan(rating) AND user_id >= 1 AND movie_id >= 1 AND rating BETWEEN 1 AND 5),
clean_ratings AS (
  SELECT * FROM valid_ratings
  WHERE user_id IN (SELECT user_id FROM clean_users)
    AND movie_id IN (SELECT movie_id FROM clean_movies)),
averages AS (
  SELECT r.movie_id::INT AS movie_id, m.title, {_mean('r.rating')} AS avg_rating,
         count(*)::INT AS rating_count
  FROM clean_ratings r JOIN clean_movies m USING (movie_id)
  GROUP BY r.movie_id, m.title),
ranked_movies AS (
  SELECT row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, title ASC, movie_id ASC)::INT
         AS rank, movie_id, title, avg_rating, rating_count
  FROM averages),
by_genre AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, g.genre
  FROM clean_ratings r JOIN movie_genres g USING (movie_id)),
genre_counts AS (
  SELECT user_id, genre, count(*) AS genre_count FROM by_genre GROUP BY user_id, genre),
top_genres AS (
  SELECT user_id, genre, genre_count FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY genre_count DESC, genre ASC) AS rn
    FROM genre_counts)
  WHERE rn = 1)
"""

AVERAGE_MOVIE_RATINGS = CLEAN_TABLES + "SELECT * FROM averages"

TOP10_MOVIES = CLEAN_TABLES + "SELECT * FROM ranked_movies WHERE rank <= 10"

RANK_MOVIES_TOP100 = CLEAN_TABLES + "SELECT * FROM ranked_movies WHERE rank <= 100"

TOP_MOVIES_MIN_SUPPORT = CLEAN_TABLES + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY avg_rating DESC, rating_count DESC, title, movie_id)::INT AS rank,
         movie_id, title, avg_rating, rating_count
  FROM averages WHERE rating_count >= 20)
WHERE rank <= 10"""

TOP_MOVIES_PER_GENRE = CLEAN_TABLES + """
SELECT * FROM (
  SELECT g.genre,
         row_number() OVER (PARTITION BY g.genre
                            ORDER BY a.avg_rating DESC, a.rating_count DESC, a.title, a.movie_id)::INT AS rank,
         a.movie_id, a.title, a.avg_rating, a.rating_count
  FROM averages a JOIN movie_genres g ON g.movie_id = a.movie_id)
WHERE rank <= 10"""

USER_FAVOURITE_GENRES = CLEAN_TABLES + """
SELECT u.user_id::INT AS user_id, u.age::INT AS age, u.gender, u.occupation, u.zip,
       t.total_ratings::INT AS total_ratings, g.genre AS favourite_genre, g.genre_count::INT AS genre_count
FROM (SELECT user_id, count(*) AS total_ratings FROM clean_ratings GROUP BY user_id
      HAVING count(*) >= 50) t
JOIN top_genres g USING (user_id)
JOIN clean_users u USING (user_id)"""

USERS_UNDER_20 = CLEAN_TABLES + """
SELECT user_id::INT AS user_id, age::INT AS age, gender, occupation, zip
FROM clean_users WHERE age < 20"""

SCIENTISTS_30_40 = CLEAN_TABLES + """
SELECT user_id::INT AS user_id, age::INT AS age, gender, occupation, zip
FROM clean_users WHERE lower(occupation) = 'scientist' AND age BETWEEN 30 AND 40"""

ACTIVE_USERS = CLEAN_TABLES + """
SELECT user_id, count(*) AS total_ratings FROM clean_ratings GROUP BY user_id HAVING count(*) >= 50"""

PARSE_RATING_LINES = CLEAN_TABLES + "SELECT * FROM parsed_ratings"

PARSE_MOVIE_LINES = CLEAN_TABLES + "SELECT movie_id, title FROM parsed_movies"

PARSE_USER_LINES = CLEAN_TABLES + "SELECT * FROM parsed_users"

DECODE_MOVIE_TEXT = CLEAN_TABLES + "SELECT file_name, line_no, text FROM movie_text"

LOAD_CLEAN_USERS = CLEAN_TABLES + "SELECT * FROM clean_users"

LOAD_CLEAN_MOVIES = CLEAN_TABLES + "SELECT * FROM clean_movies"

LOAD_MOVIE_GENRES = CLEAN_TABLES + "SELECT * FROM movie_genres"

LOAD_CLEAN_RATINGS = CLEAN_TABLES + "SELECT * FROM clean_ratings"

INPUT_ROW_COUNTS = CLEAN_TABLES + """
SELECT 'ratings' AS relation, 'raw' AS stage, (SELECT count(*) FROM rating_lines) AS row_count
UNION ALL SELECT 'ratings', 'parsed', (SELECT count(*) FROM parsed_ratings)
UNION ALL SELECT 'ratings', 'clean', (SELECT count(*) FROM clean_ratings)
UNION ALL SELECT 'movies', 'raw', (SELECT count(*) FROM movie_lines)
UNION ALL SELECT 'movies', 'parsed', (SELECT count(*) FROM parsed_movies)
UNION ALL SELECT 'movies', 'clean', (SELECT count(*) FROM clean_movies)
UNION ALL SELECT 'users', 'raw', (SELECT count(*) FROM user_lines)
UNION ALL SELECT 'users', 'parsed', (SELECT count(*) FROM parsed_users)
UNION ALL SELECT 'users', 'clean', (SELECT count(*) FROM clean_users)
UNION ALL SELECT 'movie_genres', 'clean', (SELECT count(*) FROM movie_genres)"""

QUALITY_COUNTS = CLEAN_TABLES + """
SELECT 'malformed' AS rule, (SELECT count(*) FROM rating_read WHERE NOT readable)::BIGINT AS row_count
UNION ALL SELECT 'user_id_zero', (SELECT count(*) FROM parsed_ratings WHERE user_id = 0)
UNION ALL SELECT 'user_id_below_1', (SELECT count(*) FROM parsed_ratings WHERE user_id < 1)
UNION ALL SELECT 'movie_id_below_1', (SELECT count(*) FROM parsed_ratings WHERE movie_id < 1)
UNION ALL SELECT 'rating_nan', (SELECT count(*) FROM parsed_ratings WHERE isnan(rating))
UNION ALL SELECT 'rating_out_of_range',
  (SELECT count(*) FROM parsed_ratings WHERE NOT isnan(rating) AND (rating < 1 OR rating > 5))
UNION ALL SELECT 'duplicate',
  (SELECT count(*) FROM parsed_ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM parsed_ratings))
UNION ALL SELECT 'orphan', (SELECT count(*) FROM valid_ratings
  WHERE user_id NOT IN (SELECT user_id FROM clean_users)
     OR movie_id NOT IN (SELECT movie_id FROM clean_movies))"""

RATINGS_BY_GENRE = CLEAN_TABLES + "SELECT * FROM by_genre"

USER_GENRE_COUNTS = CLEAN_TABLES + "SELECT * FROM genre_counts"

TOP_GENRE_PER_USER = CLEAN_TABLES + "SELECT * FROM top_genres"

GENRE_RATING_STATS = CLEAN_TABLES + f"""
SELECT genre, count(*) AS rating_rows, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count, {_mean('rating')} AS avg_rating
FROM by_genre GROUP BY genre"""

GENRE_COOCCURRENCE = CLEAN_TABLES + """
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count
FROM movie_genres a JOIN movie_genres b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY a.genre, b.genre"""

GENDER_GENRE_PREFERENCES = CLEAN_TABLES + f"""
SELECT gender, genre, rating_rows, rating_rows / sum(rating_rows) OVER (PARTITION BY gender) AS share,
       avg_rating
FROM (SELECT upper({_trim('u.gender')}) AS gender, b.genre, count(*) AS rating_rows,
             {_mean('b.rating')} AS avg_rating
      FROM by_genre b JOIN clean_users u USING (user_id) GROUP BY 1, 2)"""

GENRE_TREND_BY_YEAR = CLEAN_TABLES + f"""
SELECT genre, year::INT AS year, rating_rows, avg_rating,
       rating_rows / sum(rating_rows) OVER (PARTITION BY year) AS share
FROM (SELECT genre, year(to_timestamp(ts) AT TIME ZONE 'UTC') AS year, count(*) AS rating_rows,
             {_mean('rating')} AS avg_rating
      FROM by_genre GROUP BY 1, 2)"""

MOVIES_WITHOUT_GENRES = CLEAN_TABLES + """
SELECT m.movie_id, m.title,
       (SELECT count(*) FROM clean_ratings r WHERE r.movie_id = m.movie_id) AS rating_count
FROM clean_movies m WHERE m.movie_id NOT IN (SELECT movie_id FROM movie_genres)"""

_DAY = "(to_timestamp(ts) AT TIME ZONE 'UTC')::DATE"
_MONTH = f"date_trunc('month', {_DAY})::DATE"

DAILY_RATING_COUNTS = CLEAN_TABLES + f"""
SELECT {_DAY} AS rating_date, count(*) AS rating_rows, count(DISTINCT user_id) AS user_count,
       count(DISTINCT movie_id) AS movie_count, {_mean('rating')} AS avg_rating
FROM clean_ratings GROUP BY 1"""

MONTHLY_MOVIE_AVERAGES = CLEAN_TABLES + f"""
SELECT movie_id, {_MONTH} AS month, count(*) AS rating_count, {_mean('rating')} AS avg_rating
FROM clean_ratings GROUP BY 1, 2"""

TOP_MOVIES_BY_MONTH = CLEAN_TABLES + f"""
SELECT month, rank, movie_id, rating_count, avg_rating FROM (
  SELECT *, row_number() OVER (PARTITION BY month
                               ORDER BY rating_count DESC, avg_rating DESC, movie_id)::INT AS rank
  FROM (SELECT movie_id, {_MONTH} AS month, count(*) AS rating_count, {_mean('rating')} AS avg_rating
        FROM clean_ratings GROUP BY 1, 2))
WHERE rank <= 10"""

MOVIE_RATING_PROFILE = CLEAN_TABLES + f"""
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS rater_count,
       {_mean('rating')} AS avg_rating, min(rating) AS min_rating, max(rating) AS max_rating,
       stddev_samp(rating) AS stddev, min(ts) AS first_ts, max(ts) AS last_ts
FROM clean_ratings GROUP BY movie_id"""

USER_RATING_PROFILE = CLEAN_TABLES + f"""
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       {_mean('rating')} AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) >= 50 AS active
FROM clean_ratings GROUP BY user_id"""

MOVIE_RATING_HISTOGRAM = CLEAN_TABLES + """
SELECT movie_id, rating, count(*) AS rating_rows FROM clean_ratings GROUP BY movie_id, rating"""

FIRST_RATING_COHORTS = CLEAN_TABLES + f"""
SELECT c.cohort_month,
       ((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month))::INT
         AS months_after,
       count(DISTINCT m.user_id) AS users
FROM (SELECT DISTINCT user_id, {_MONTH} AS month FROM clean_ratings) m
JOIN (SELECT user_id, min({_MONTH}) AS cohort_month FROM clean_ratings GROUP BY user_id) c
  USING (user_id)
GROUP BY 1, 2"""

USER_RATING_SESSIONS = CLEAN_TABLES + """
SELECT user_id, session_no::INT AS session_no, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS rating_rows, count(DISTINCT movie_id) AS movie_count
FROM (SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating)
                               <= 1800 THEN 0 ELSE 1 END AS s
            FROM clean_ratings))
GROUP BY user_id, session_no"""

ROLLING_7DAY_MOVIE_COUNTS = CLEAN_TABLES + f"""
SELECT d.movie_id, d.rating_date, d.day_rows, sum(w.n) AS rows_7d,
       {_mean_of('sum(w.units)', 'sum(w.n)')} AS avg_7d
FROM (SELECT movie_id, {_DAY} AS rating_date, count(*) AS day_rows FROM clean_ratings GROUP BY 1, 2) d
JOIN (SELECT movie_id, {_DAY} AS rating_date, count(*) AS n,
             sum(round(rating * 10000)::BIGINT) AS units
      FROM clean_ratings GROUP BY 1, 2) w
  ON w.movie_id = d.movie_id AND w.rating_date BETWEEN d.rating_date - 6 AND d.rating_date
GROUP BY d.movie_id, d.rating_date, d.day_rows"""

OCCUPATION_RATING_STATS = CLEAN_TABLES + f"""
SELECT lower({_trim('u.occupation')}) AS occupation, count(DISTINCT u.user_id) AS users,
       count(DISTINCT r.user_id) AS raters, count(r.user_id) AS rating_rows,
       {_mean('r.rating')} AS avg_rating
FROM clean_users u LEFT JOIN clean_ratings r USING (user_id)
GROUP BY 1"""

AGE_GENDER_COHORTS = CLEAN_TABLES + f"""
SELECT CASE WHEN u.age < 20 THEN 'under_20' WHEN u.age < 30 THEN '20_29' WHEN u.age < 40 THEN '30_39'
            WHEN u.age < 50 THEN '40_49' WHEN u.age < 60 THEN '50_59' ELSE '60_plus' END AS age_band,
       upper({_trim('u.gender')}) AS gender, count(DISTINCT u.user_id) AS users,
       count(r.user_id) AS rating_rows, {_mean('r.rating')} AS avg_rating
FROM clean_users u LEFT JOIN clean_ratings r USING (user_id)
GROUP BY 1, 2"""

USER_MOVIE_MATRIX_STATS = CLEAN_TABLES + """,
scoped AS (
  SELECT 'all' AS scope, user_id, movie_id FROM clean_ratings
  UNION ALL
  SELECT 'active', user_id, movie_id FROM clean_ratings
  WHERE user_id IN (SELECT user_id FROM clean_ratings GROUP BY user_id HAVING count(*) >= 50))
SELECT scope, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       count(DISTINCT (user_id, movie_id)) AS pairs,
       count(DISTINCT (user_id, movie_id)) / (count(DISTINCT user_id) * count(DISTINCT movie_id)) AS density
FROM scoped GROUP BY scope"""

REPEAT_RATINGS = CLEAN_TABLES + """
SELECT user_id, movie_id, count(*) AS rating_count, min(ts) AS first_ts, max(ts) AS last_ts,
       arg_max(rating, (ts, rating)) AS last_rating
FROM clean_ratings GROUP BY user_id, movie_id HAVING count(*) >= 2"""

REJECTED_RATING_QUARANTINE = CLEAN_TABLES + """
SELECT DISTINCT file_name, line_no, line,
  CASE WHEN NOT readable THEN 'malformed'
       WHEN isnan(rating) THEN 'rating_nan'
       WHEN user_id < 1 OR movie_id < 1 THEN 'invalid_id'
       WHEN rating < 1 OR rating > 5 THEN 'rating_out_of_range'
       WHEN user_id NOT IN (SELECT user_id FROM clean_users) THEN 'unknown_user'
       WHEN movie_id NOT IN (SELECT movie_id FROM clean_movies) THEN 'unknown_movie'
  END AS reason
FROM rating_read
WHERE NOT readable OR isnan(rating) OR user_id < 1 OR movie_id < 1 OR rating < 1 OR rating > 5
   OR user_id NOT IN (SELECT user_id FROM clean_users)
   OR movie_id NOT IN (SELECT movie_id FROM clean_movies)"""

ORPHAN_ID_COUNTS = CLEAN_TABLES + """
SELECT 'user' AS kind, user_id AS id, count(*) AS rating_rows FROM valid_ratings
WHERE user_id NOT IN (SELECT user_id FROM clean_users) GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*) FROM valid_ratings
WHERE movie_id NOT IN (SELECT movie_id FROM clean_movies) GROUP BY movie_id"""

CONFLICTING_USER_RECORDS = CLEAN_TABLES + """
SELECT p.user_id, p.profile_count, u.age AS kept_age, u.occupation AS kept_occupation
FROM (SELECT user_id, count(*) AS profile_count FROM (
        SELECT DISTINCT user_id, age, gender, occupation, zip FROM parsed_users
        WHERE user_id >= 1 AND age > 0)
      GROUP BY user_id HAVING count(*) >= 2) p
JOIN clean_users u USING (user_id)"""

DUPLICATE_MOVIE_IDS = CLEAN_TABLES + """
SELECT d.movie_id, d.line_count, d.title_count, m.title AS kept_title,
       (SELECT count(*) FROM movie_genres g WHERE g.movie_id = d.movie_id) AS genre_count
FROM (SELECT movie_id, count(*) AS line_count, count(DISTINCT title) AS title_count
      FROM parsed_movies WHERE movie_id >= 1 GROUP BY movie_id HAVING count(*) >= 2) d
JOIN clean_movies m USING (movie_id)"""

REDELIVERED_ROWS = """
SELECT file_name, line_no, count(*) AS copies FROM rating_lines
GROUP BY file_name, line_no HAVING count(*) > 1"""

FILE_LOAD_SUMMARY = CLEAN_TABLES + """
SELECT file_name, count(*) AS raw_rows, count(DISTINCT line_no) AS distinct_lines,
       count(DISTINCT CASE WHEN NOT readable THEN line_no END) AS malformed,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM rating_read GROUP BY file_name"""

LATE_ARRIVAL_REPORT = CLEAN_TABLES + """
SELECT arrival_date, count(*) AS lines, count(*) FILTER (WHERE lateness > 86400) AS late_lines,
       max(lateness) AS max_lateness_s
FROM (SELECT DISTINCT file_name, line_no, (arrived_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
             ((epoch_us(arrived_at) - ts * 1000000) - ((epoch_us(arrived_at) - ts * 1000000) % 1000000
               + 1000000) % 1000000) // 1000000 AS lateness
      FROM rating_read WHERE readable)
GROUP BY arrival_date"""

STALE_STORED_KEYS = CLEAN_TABLES + """
SELECT s.movie_id, s.title, s.avg_rating, s.rating_count,
       s.movie_id IN (SELECT movie_id FROM clean_movies) AS in_catalogue
FROM stored_averages s WHERE s.movie_id NOT IN (SELECT movie_id FROM averages)"""

CHANGED_AVERAGES = CLEAN_TABLES + """
SELECT a.movie_id::BIGINT AS movie_id, s.avg_rating AS old_avg, a.avg_rating AS new_avg,
       s.rating_count AS old_count, a.rating_count AS new_count,
       CASE WHEN s.movie_id IS NULL THEN 'new'
            WHEN s.avg_rating = a.avg_rating AND s.rating_count = a.rating_count
                 AND coalesce(s.title = a.title, false) THEN 'same'
            ELSE 'changed' END AS change
FROM averages a LEFT JOIN stored_averages s ON s.movie_id = a.movie_id"""

UPSERT_AVERAGE_RATINGS = CLEAN_TABLES + """
SELECT movie_id::BIGINT AS movie_id, title, avg_rating, rating_count FROM averages
UNION ALL
SELECT movie_id, title, avg_rating, rating_count FROM stored_averages
WHERE movie_id NOT IN (SELECT movie_id FROM averages)"""

_TOP10_CELLS = """
SELECT 'rank_' || rank AS row_key, 'info' AS family, q AS qualifier, v AS value
FROM (SELECT rank, movie_id::VARCHAR AS movie_id, title, avg_rating::VARCHAR AS avg_rating,
             rating_count::VARCHAR AS rating_count FROM ranked_movies WHERE rank <= {k})
UNPIVOT (v FOR q IN (movie_id, title, avg_rating, rating_count))"""

EXPORT_TOP10_CELLS = CLEAN_TABLES + _TOP10_CELLS.format(k=10)

UPSERT_WIDE_CELLS = CLEAN_TABLES + _TOP10_CELLS.format(k=20)

SCAN_WIDE_CELLS = CLEAN_TABLES + """,
cells AS (""" + _TOP10_CELLS.format(k=10) + """),
first_keys AS (
  SELECT row_key, row_number() OVER (ORDER BY row_key::BLOB)::INT AS row_pos
  FROM (SELECT DISTINCT row_key FROM cells) ORDER BY row_key::BLOB LIMIT 5)
SELECT k.row_pos, c.row_key, c.family, c.qualifier, c.value
FROM cells c JOIN first_keys k USING (row_key)"""

MOVIE_SIMILARITY_COSINE = CLEAN_TABLES + """,
entries AS (SELECT user_id, movie_id, avg(rating) AS r FROM clean_ratings GROUP BY 1, 2)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_users,
       sum(a.r * b.r) / sqrt(sum(a.r * a.r) * sum(b.r * b.r)) AS cosine
FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2 HAVING count(*) >= 10"""

RELEASE_DECADE_STATS = CLEAN_TABLES + f""",
kept_dates AS (
  SELECT movie_id, year(d) AS release_year FROM (
    SELECT movie_id, d, row_number() OVER (PARTITION BY movie_id ORDER BY title, d NULLS FIRST) AS rn
    FROM (SELECT movie_id, title,
                 CASE WHEN regexp_matches(p[3], '^[0-9]{{2}}-[A-Z][a-z]{{2}}-[0-9]{{4}}$')
                      THEN try_strptime(p[3], '%d-%b-%Y')::DATE END AS d
          FROM parsed_movies WHERE movie_id >= 1))
  WHERE rn = 1),
per_movie AS (
  SELECT movie_id, count(*) AS n, sum(round(rating * 10000)::BIGINT) AS units
  FROM clean_ratings GROUP BY movie_id)
SELECT (k.release_year // 10 * 10)::INT AS decade, count(*) AS movies, count(p.n) AS rated_movies,
       coalesce(sum(p.n), 0) AS rating_rows, {_mean_of('sum(p.units)', 'sum(p.n)')} AS avg_rating
FROM kept_dates k LEFT JOIN per_movie p USING (movie_id)
GROUP BY 1"""

TITLE_SEARCH_INDEX = CLEAN_TABLES + r""",
title_words AS (
  SELECT movie_id, regexp_extract_all(strip_accents(lower(title)), '[\p{L}\p{Nd}]+') AS words
  FROM clean_movies),
positioned AS (
  SELECT movie_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS pos FROM title_words)
SELECT word, movie_id, list(pos::INT ORDER BY pos) AS positions
FROM positioned GROUP BY word, movie_id"""

NEAR_MATCHING_TITLES = CLEAN_TABLES + """,
films AS (
  SELECT min(movie_id) AS movie_id, arg_min(title, movie_id) AS title, trim(lower(title), ' ') AS folded
  FROM clean_movies GROUP BY 3 HAVING folded <> ''),
pieces AS (
  SELECT movie_id, title,
         list_distinct(list_transform(range(1, greatest(length(folded) - 2, 1) + 1), lambda i: substr(folded, i, 3))) AS p
  FROM films)
SELECT movie_a, movie_b, title_a, title_b, common / (sizes - common) AS likeness FROM (
  SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, a.title AS title_a, b.title AS title_b,
         len(a.p) + len(b.p) AS sizes, len(list_intersect(a.p, b.p)) AS common
  FROM pieces a JOIN pieces b ON a.movie_id < b.movie_id)
WHERE common / (sizes - common) >= 0.8"""


def _before(by: str) -> str:
    units = f"sum(round(rating * 10000)::BIGINT) OVER by_{by}"
    return f"""count(*) OVER by_{by} AS {by}_prior_count,
       {_mean_of(units, f'count(*) OVER by_{by}')} AS {by}_prior_avg"""


RATINGS_WITH_PRIOR_MEANS = CLEAN_TABLES + f"""
SELECT user_id, movie_id, rating, ts, {_before('movie')}, {_before('user')}
FROM clean_ratings
WINDOW by_movie AS (PARTITION BY movie_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_user AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

# Statement per job name.
FILMS_RATED_NEXT = CLEAN_TABLES + """
SELECT movie_id, next_movie_id, count(*) AS times, count(DISTINCT user_id) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM (SELECT user_id, movie_id, ts, lead(movie_id) OVER w AS next_movie_id, lead(ts) OVER w AS next_ts
      FROM (SELECT DISTINCT user_id, movie_id, ts FROM clean_ratings)
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, movie_id))
WHERE next_ts - ts <= 1800 AND next_movie_id <> movie_id
GROUP BY movie_id, next_movie_id"""

BY_QUERY = {
    "films_rated_next": FILMS_RATED_NEXT,
    "average_movie_ratings": AVERAGE_MOVIE_RATINGS,
    "top10_movies": TOP10_MOVIES,
    "rank_movies_top100": RANK_MOVIES_TOP100,
    "top_movies_min_support": TOP_MOVIES_MIN_SUPPORT,
    "top_movies_per_genre": TOP_MOVIES_PER_GENRE,
    "user_favourite_genres": USER_FAVOURITE_GENRES,
    "users_under_20": USERS_UNDER_20,
    "scientists_30_40": SCIENTISTS_30_40,
    "active_users": ACTIVE_USERS,
    "parse_rating_lines": PARSE_RATING_LINES,
    "parse_movie_lines": PARSE_MOVIE_LINES,
    "parse_user_lines": PARSE_USER_LINES,
    "decode_movie_text": DECODE_MOVIE_TEXT,
    "load_clean_users": LOAD_CLEAN_USERS,
    "load_clean_movies": LOAD_CLEAN_MOVIES,
    "load_movie_genres": LOAD_MOVIE_GENRES,
    "load_clean_ratings": LOAD_CLEAN_RATINGS,
    "input_row_counts": INPUT_ROW_COUNTS,
    "quality_counts": QUALITY_COUNTS,
    "ratings_by_genre": RATINGS_BY_GENRE,
    "user_genre_counts": USER_GENRE_COUNTS,
    "top_genre_per_user": TOP_GENRE_PER_USER,
    "genre_rating_stats": GENRE_RATING_STATS,
    "genre_cooccurrence": GENRE_COOCCURRENCE,
    "gender_genre_preferences": GENDER_GENRE_PREFERENCES,
    "genre_trend_by_year": GENRE_TREND_BY_YEAR,
    "movies_without_genres": MOVIES_WITHOUT_GENRES,
    "daily_rating_counts": DAILY_RATING_COUNTS,
    "monthly_movie_averages": MONTHLY_MOVIE_AVERAGES,
    "top_movies_by_month": TOP_MOVIES_BY_MONTH,
    "movie_rating_profile": MOVIE_RATING_PROFILE,
    "user_rating_profile": USER_RATING_PROFILE,
    "movie_rating_histogram": MOVIE_RATING_HISTOGRAM,
    "first_rating_cohorts": FIRST_RATING_COHORTS,
    "user_rating_sessions": USER_RATING_SESSIONS,
    "rolling_7day_movie_counts": ROLLING_7DAY_MOVIE_COUNTS,
    "occupation_rating_stats": OCCUPATION_RATING_STATS,
    "age_gender_cohorts": AGE_GENDER_COHORTS,
    "user_movie_matrix_stats": USER_MOVIE_MATRIX_STATS,
    "repeat_ratings": REPEAT_RATINGS,
    "rejected_rating_quarantine": REJECTED_RATING_QUARANTINE,
    "orphan_id_counts": ORPHAN_ID_COUNTS,
    "conflicting_user_records": CONFLICTING_USER_RECORDS,
    "duplicate_movie_ids": DUPLICATE_MOVIE_IDS,
    "redelivered_rows": REDELIVERED_ROWS,
    "file_load_summary": FILE_LOAD_SUMMARY,
    "late_arrival_report": LATE_ARRIVAL_REPORT,
    "stale_stored_keys": STALE_STORED_KEYS,
    "changed_averages": CHANGED_AVERAGES,
    "upsert_average_ratings": UPSERT_AVERAGE_RATINGS,
    "export_top10_cells": EXPORT_TOP10_CELLS,
    "upsert_wide_cells": UPSERT_WIDE_CELLS,
    "scan_wide_cells": SCAN_WIDE_CELLS,
    "release_decade_stats": RELEASE_DECADE_STATS,
    "title_search_index": TITLE_SEARCH_INDEX,
    "ratings_with_prior_means": RATINGS_WITH_PRIOR_MEANS,
}
