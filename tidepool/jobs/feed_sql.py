"""Reference SQL (DuckDB dialect) stating what the feed jobs return, over tables registered as views.

Each constant computes one job's result directly from ``tweet_lines``; tests run it in DuckDB
and compare with the Spark job.
"""

from __future__ import annotations

from tidepool.functions.text import STOP_WORDS, TRACK_KEYWORDS

_STOP_LIST = ", ".join(f"'{w}'" for w in STOP_WORDS)
_KEYWORD_LIST = "[" + ", ".join(f"'{k}'" for k in TRACK_KEYWORDS) + "]"


def _int64(path: str) -> str:
    return (
        f"(json_type(raw, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"AND try_cast(json_extract_string(raw, '{path}') AS BIGINT) IS NOT NULL)"
    )


JUDGED_LINES = f"""
judged AS (
  SELECT line_id, raw,
    CASE
      WHEN raw IS NULL OR trim(raw, ' ' || chr(9) || chr(13) || chr(10)) = '' THEN 'blank'
      WHEN NOT json_valid(raw) THEN 'malformed'
      WHEN json_type(raw) <> 'OBJECT' THEN 'malformed'
      WHEN coalesce({_int64('$.id')}
        AND json_type(raw, '$.id_str') = 'VARCHAR' AND json_type(raw, '$.text') = 'VARCHAR'
        AND json_type(raw, '$.source') = 'VARCHAR' AND json_type(raw, '$.truncated') = 'BOOLEAN'
        AND {_int64('$.retweet_count')} AND {_int64('$.user.id')}, false) THEN 'valid'
      ELSE 'missing_fields'
    END AS status
  FROM tweet_lines
),
posts AS (
  SELECT line_id, raw, json_extract_string(raw, '$.text') AS text, json_extract_string(raw, '$.lang') AS lang
  FROM judged WHERE status = 'valid'
),
pieces AS (
  SELECT line_id, lang, text, unnest(string_split(text, ' ')) AS piece FROM posts
),
words AS (
  SELECT line_id, lang, lower(piece) AS word FROM pieces
  WHERE regexp_full_match(piece, '[A-Za-z0-9_]+') AND lower(piece) NOT IN ({_STOP_LIST})
),
matched AS (
  SELECT line_id, list_sort(list_distinct(list_intersect(
           list_transform(regexp_extract_all(text, '[\\pL\\pN_]+'), lambda x: lower(x)), {_KEYWORD_LIST}))) AS keywords
  FROM posts
),
tags AS (
  SELECT line_id, unnest(json_extract_string(raw, '$.entities.hashtags[*].text')) AS tag FROM posts
),
usable_tags AS (
  SELECT line_id, lower(tag) AS hashtag FROM tags
  WHERE tag IS NOT NULL AND regexp_full_match(tag, '[A-Za-z0-9_]+') AND lower(tag) NOT IN ({_STOP_LIST})
)
"""


def _with(body: str) -> str:
    return "WITH " + JUDGED_LINES.strip() + "\n" + body


REJECT_BAD_RECORDS_SQL = _with("SELECT line_id, status AS reason, raw FROM judged WHERE status IN ('malformed', 'missing_fields')")

TWEET_TEXT_SQL = _with("SELECT line_id, text FROM posts")

TEXT_PREVIEW_SQL = _with("SELECT line_id, substring(text, 1, 20) || '...' AS preview FROM posts")

PARSE_TWEETS_SQL = _with("""
SELECT line_id,
  CAST(json_extract_string(raw, '$.id') AS BIGINT) AS id,
  json_extract_string(raw, '$.id_str') AS id_str,
  json_extract_string(raw, '$.created_at') AS created_at,
  text,
  json_extract_string(raw, '$.source') AS source,
  lang,
  CAST(json_extract_string(raw, '$.truncated') AS BOOLEAN) AS truncated,
  try_cast(json_extract_string(raw, '$.retweet_count') AS INTEGER) AS retweet_count,
  CAST(json_extract_string(raw, '$.user.id') AS BIGINT) AS user_id,
  json_extract_string(raw, '$.user.screen_name') AS screen_name,
  coalesce(list_filter(json_extract_string(raw, '$.entities.hashtags[*].text'), lambda x: x IS NOT NULL), []) AS hashtags,
  coalesce(json_type(raw, '$.retweeted_status') = 'OBJECT', false) AS is_retweet,
  CASE WHEN json_type(raw, '$.retweeted_status') = 'OBJECT'
       THEN try_cast(json_extract_string(raw, '$.retweeted_status.id') AS BIGINT) END AS retweeted_id
FROM posts""")

TRACK_FILTER_SQL = _with("SELECT line_id, keywords FROM matched WHERE len(keywords) > 0")

TOKENIZE_SQL = _with("""
SELECT line_id, list_transform(list_filter(string_split(text, ' '), lambda x: regexp_full_match(x, '[A-Za-z0-9_]+')),
                               lambda x: lower(x)) AS tokens
FROM posts""")

REMOVE_STOP_WORDS_SQL = _with(f"""
SELECT line_id, list_filter(list_transform(list_filter(string_split(text, ' '),
                              lambda x: regexp_full_match(x, '[A-Za-z0-9_]+')), lambda x: lower(x)),
                            lambda x: x NOT IN ({_STOP_LIST})) AS words
FROM posts""")

DOCUMENT_WORD_COUNTS_SQL = _with("SELECT line_id, word, CAST(count(*) AS INTEGER) AS count FROM words GROUP BY line_id, word")

WORD_COUNTS_SQL = _with("SELECT word, count(*) AS count FROM words GROUP BY word")


def _top(source: str, unit: str, n: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, {unit}) AS INTEGER) AS rank, {unit}, count
FROM ({source}) c ORDER BY count DESC, {unit} LIMIT {n}"""


TOP_WORDS_SQL = _with(_top("SELECT word, count(*) AS count FROM words GROUP BY word", "word", 15))

TOP_VOCABULARY_SQL = _with(_top("SELECT word, count(*) AS count FROM words GROUP BY word", "word", 500))

DISTINCT_WORDS_SQL = _with("SELECT count(DISTINCT word) AS distinct_words, count(word) AS total_words FROM words")

TOP_WORDS_BY_LANG_SQL = _with("""
SELECT lang, rank, word, count FROM (
  SELECT lang, word, count,
         CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM (SELECT lang, word, count(*) AS count FROM words GROUP BY lang, word) c
) r WHERE rank <= 15""")

EXPLODE_HASHTAGS_SQL = _with("""
SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, tag AS hashtag FROM (
  SELECT line_id, unnest(json_extract_string(raw, '$.entities.hashtags[*].text')) AS tag,
         unnest(range(1, 1 + len(json_extract_string(raw, '$.entities.hashtags[*].text')))) AS pos
  FROM posts
) t WHERE tag IS NOT NULL""")

HASHTAG_COUNTS_SQL = _with("SELECT hashtag, count(*) AS count FROM usable_tags GROUP BY hashtag")

KEYWORD_MENTIONS_SQL = _with(f"""
SELECT k.keyword, count(m.line_id) AS posts
FROM (SELECT unnest({_KEYWORD_LIST}) AS keyword) k
LEFT JOIN (SELECT line_id, unnest(keywords) AS keyword FROM matched) m ON m.keyword = k.keyword
GROUP BY k.keyword""")

_KEPT_WORDS = "SELECT w.word FROM words w JOIN matched m USING (line_id) WHERE len(m.keywords) > 0"
_KEPT_TAGS = "SELECT t.hashtag FROM usable_tags t JOIN matched m USING (line_id) WHERE len(m.keywords) > 0"

TRENDING_WORDS_SQL = _with(_top(f"SELECT word, count(*) AS count FROM ({_KEPT_WORDS}) k GROUP BY word", "word", 15))

TRENDING_HASHTAGS_SQL = _with(
    _top(f"SELECT hashtag, count(*) AS count FROM ({_KEPT_TAGS}) k GROUP BY hashtag", "hashtag", 15)
)

FORMAT_LEADERBOARD_SQL = _with(f"""
SELECT coalesce(string_agg(word || ':' || CAST(count AS VARCHAR), '  ' ORDER BY rank), '') AS leaderboard
FROM ({_top(f"SELECT word, count(*) AS count FROM ({_KEPT_WORDS}) k GROUP BY word", "word", 15)}) t""")

FEED_VALIDATION_SUMMARY_SQL = _with(f"""
SELECT count(*) AS lines,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'valid') AS valid,
       count(*) FILTER (WHERE status = 'malformed') AS malformed,
       count(*) FILTER (WHERE status = 'missing_fields') AS missing_fields,
       (SELECT count(*) FROM matched WHERE len(keywords) > 0) AS matched,
       (SELECT count(*) FROM ({_KEPT_WORDS}) k) AS words
FROM judged""")

KEPT_WORD_COUNTS_SQL = _with(f"SELECT word, count(*) AS count FROM ({_KEPT_WORDS}) k GROUP BY word")

READ_TWEET_LINES_SQL = "SELECT line_id, received_at, feed_file, raw FROM tweet_lines"

TRENDING_WORDS_BY_HOUR_SQL = """
WITH """ + JUDGED_LINES.strip() + f""",
hourly AS (
  SELECT date_trunc('hour', l.received_at) AS hour, w.word
  FROM words w JOIN matched m USING (line_id) JOIN tweet_lines l USING (line_id) WHERE len(m.keywords) > 0
)
SELECT hour, rank, word, count FROM (
  SELECT hour, word, count, CAST(row_number() OVER (PARTITION BY hour ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM (SELECT hour, word, count(*) AS count FROM hourly GROUP BY hour, word) c
) r WHERE rank <= 15"""

ACCOUNT_SHARE_SQL = _with("""
SELECT user_id, posts, words, posts / sum(posts) OVER () AS post_share,
       CASE WHEN sum(words) OVER () > 0 THEN words / sum(words) OVER () ELSE 0.0 END AS word_share
FROM (
  SELECT CAST(json_extract_string(p.raw, '$.user.id') AS BIGINT) AS user_id, count(*) AS posts,
         CAST(coalesce(sum(w.n), 0) AS BIGINT) AS words
  FROM posts p LEFT JOIN (SELECT line_id, count(*) AS n FROM words GROUP BY line_id) w USING (line_id)
  GROUP BY 1
) u""")

RISING_WORDS_SQL = """
WITH """ + JUDGED_LINES.strip() + """,
daily AS (
  SELECT CAST(l.received_at AS DATE) AS day, w.word, count(*) AS n
  FROM words w JOIN matched m USING (line_id) JOIN tweet_lines l USING (line_id) WHERE len(m.keywords) > 0 GROUP BY ALL
),
totals AS (SELECT day, sum(n) AS total FROM daily GROUP BY day),
rises AS (
  SELECT d.day, d.word, d.n AS count, coalesce(p.n, 0) AS previous_count, t.total, b.total AS previous_total,
         d.n * b.total - coalesce(p.n, 0) * t.total AS gain
  FROM daily d JOIN totals t ON t.day = d.day JOIN totals b ON b.day = d.day - 1
  LEFT JOIN daily p ON p.day = d.day - 1 AND p.word = d.word
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY gain DESC, word) AS INTEGER) AS rank, word, count, previous_count,
       CAST(gain AS DOUBLE) / (CAST(total AS DOUBLE) * previous_total) AS rise
FROM rises WHERE gain > 0 QUALIFY rank <= 15"""

FEED_OUTAGES_SQL = """
WITH pairs AS (
  SELECT lag(received_at) OVER w AS outage_start, received_at AS outage_end, conn_id IS DISTINCT FROM lag(conn_id) OVER w AS reconnected
  FROM feed_chunks WHERE received_at IS NOT NULL WINDOW w AS (ORDER BY received_at, chunk_id)
)
SELECT outage_start, outage_end, (epoch_us(outage_end) - epoch_us(outage_start)) // 1000 AS duration_ms, reconnected
FROM pairs WHERE epoch_us(outage_end) - epoch_us(outage_start) > 90000000"""

TREND_CONTEXT_SQL = """
WITH """ + JUDGED_LINES.strip() + f""",
kept AS (SELECT w.line_id, w.word FROM words w JOIN matched m USING (line_id) WHERE len(m.keywords) > 0),
top AS (SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank FROM kept GROUP BY word QUALIFY rank <= 15),
once AS (SELECT DISTINCT line_id, word FROM kept),
held AS (SELECT word, CAST(count(*) AS DOUBLE) AS n FROM once GROUP BY word),
pairs AS (
  SELECT t.rank, t.word, o.word AS companion, CAST(count(*) AS DOUBLE) AS k
  FROM top t JOIN once l ON l.word = t.word JOIN once o ON o.line_id = l.line_id AND o.word <> t.word GROUP BY ALL
),
cells AS (
  SELECT p.*, a.n AS a, b.n AS b, (SELECT CAST(count(*) AS DOUBLE) FROM matched WHERE len(keywords) > 0) AS n
  FROM pairs p JOIN held a ON a.word = p.word JOIN held b ON b.word = p.companion
),
scored AS (
  SELECT rank, word, companion, CAST(k AS BIGINT) AS posts,
         round(2 * list_sum(list_transform(
           [[k, a * b], [a - k, a * (n - b)], [b - k, (n - a) * b], [n - a - b + k, (n - a) * (n - b)]],
           lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] * n / x[2]) ELSE 0 END)), 6) AS score
  FROM cells WHERE k * n > a * b
)
SELECT rank, CAST(row_number() OVER (PARTITION BY rank ORDER BY score DESC, companion) AS INTEGER) AS place, word, companion, posts, score
FROM scored QUALIFY place <= 10"""
