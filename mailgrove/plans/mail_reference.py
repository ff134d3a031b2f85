"""Reference SQL (DuckDB) for the mail queries of :mod:`mailgrove.plans.mail` and friends.

Each constant states, over the input tables registered as views under their names
(``mail_files``, ``stop_words``), what the query of the same name returns. They are an
independent second implementation used by the tests: parsing is written with DuckDB's list
functions and RE2 regular expressions rather than Spark's.
"""

from __future__ import annotations

# ASCII white space trimmed from mail lines: space, tab, CR, LF, VT, FF.
_WS = "(' ' || chr(9) || chr(13) || chr(10) || chr(11) || chr(12))"

_SCOPE = "regexp_matches(path, '^.+/(.+)/all_documents/([^/]+)$')"

_VERSIONS = """versions AS (
  SELECT doc_id, any_value(path) AS path, any_value(content) AS content, any_value(modified) AS modified
  FROM mail_files GROUP BY doc_id
)"""

_CURRENT = f"""current_files AS (
  SELECT doc_id, path, content, modified FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified DESC NULLS LAST, doc_id DESC) AS rn
    FROM versions WHERE {_SCOPE}
  ) WHERE rn = 1
)"""


def _chain(source: str) -> str:
    """CTEs that parse rows of ``source`` into headers, envelope, recipients and kept tokens."""
    return rf"""split_lines AS (
  SELECT doc_id, path, content,
    list_transform(
      regexp_split_to_array(regexp_replace(content, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r'),
      lambda x: trim(x, {_WS})) AS tl
  FROM {source}
),
blocks AS (
  SELECT *, coalesce(list_position(tl, ''), 0) AS bpos FROM split_lines
),
parsed AS (
  SELECT doc_id, path, content,
    list_transform(
      list_filter(CASE WHEN bpos > 0 THEN tl[1:bpos - 1] ELSE tl END, lambda l: contains(l, ':')),
      lambda l: {{'key': split_part(l, ':', 1), 'value': substr(l, strpos(l, ':') + 1)}}) AS headers,
    CASE WHEN bpos > 0 THEN array_to_string(tl[bpos + 1:], ' ') ELSE '' END AS body
  FROM blocks
),
envelope AS (
  SELECT doc_id, path, content, headers, body,
    trim(coalesce(list_filter(headers, lambda h: h.key = 'From')[-1].value, ''), {_WS}) AS sender,
    trim(coalesce(list_filter(headers, lambda h: h.key = 'X-From')[-1].value, ''), {_WS}) AS sender_name,
    trim(coalesce(list_filter(headers, lambda h: h.key = 'Subject')[-1].value, ''), {_WS}) AS subject,
    len(list_filter(headers, lambda h: h.key = 'Subject'))::INTEGER AS n_subject_headers,
    flatten(list_transform(list_filter(headers, lambda h: h.key = 'To'),
      lambda h: list_transform(
        list_filter(
          list_transform(
            CASE WHEN contains(trim(h.value, {_WS}), ';') THEN string_split(trim(h.value, {_WS}), ';')
                 ELSE string_split(trim(h.value, {_WS}), ',') END,
            lambda p: split_part(trim(p, {_WS}), ' ', 1)),
          lambda c: contains(c, '@')),
        lambda c: translate(c, '?|$"''!<>', '')))) AS recipients
  FROM parsed
),
marked AS (
  SELECT *,
    regexp_replace(
      regexp_replace(
        trim(translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), {_WS}),
        '(?s)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>|<[a-z/!?][^>]*>', '', 'g'),
      '&(#[0-9]+|#x[0-9a-f]+|[a-z][a-z0-9]*);', ' ', 'g') AS text
  FROM envelope
),
kept AS (
  SELECT m.*, regexp_extract_all(m.text, '[a-z]+') AS tokens,
    list_filter(regexp_extract_all(m.text, '[a-z]+'), lambda t: NOT list_contains(s.stops, t)) AS kept
  FROM marked m, (SELECT coalesce(list(word), []::VARCHAR[]) AS stops FROM stop_words) s
)"""


def _over_versions(select: str) -> str:
    return f"WITH {_VERSIONS},\n{_chain('versions')}\n{select}"


def _over_current(select: str) -> str:
    return f"WITH {_VERSIONS},\n{_CURRENT},\n{_chain('current_files')}\n{select}"


MAILDIR_SCAN_SQL = f"WITH {_VERSIONS},\n{_CURRENT}\nSELECT doc_id, path, content, modified FROM current_files"

MAILBOX_FROM_PATH_SQL = f"""WITH {_VERSIONS}
SELECT doc_id,
  regexp_extract(path, '^.+/(.+)/all_documents/([^/]+)$', 1) AS mailbox,
  regexp_extract(path, '^.+/(.+)/all_documents/([^/]+)$', 2) AS file_name
FROM versions"""

MESSAGE_BODY_SQL = _over_versions("SELECT doc_id, body FROM parsed")

MESSAGE_HEADERS_SQL = _over_versions("""SELECT doc_id, (i - 1)::INTEGER AS pos, h.key AS key, h.value AS value
FROM (SELECT doc_id, unnest(headers) AS h, generate_subscripts(headers, 1) AS i FROM parsed)""")

MESSAGE_ENVELOPE_SQL = _over_versions(
    "SELECT doc_id, sender, sender_name, subject, n_subject_headers FROM envelope"
)

RECIPIENT_CANDIDATES_SQL = _over_versions(rf"""SELECT doc_id, header_pos, (j - 1)::INTEGER AS piece_pos,
  split_part(trim(piece, {_WS}), ' ', 1) AS candidate
FROM (
  SELECT doc_id, header_pos, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS j
  FROM (
    SELECT doc_id, (i - 1)::INTEGER AS header_pos,
      CASE WHEN contains(trim(h.value, {_WS}), ';') THEN string_split(trim(h.value, {_WS}), ';')
           ELSE string_split(trim(h.value, {_WS}), ',') END AS pieces
    FROM (SELECT doc_id, unnest(headers) AS h, generate_subscripts(headers, 1) AS i FROM parsed)
    WHERE h.key = 'To'
  )
)""")

MESSAGE_RECIPIENTS_SQL = _over_versions("SELECT doc_id, recipients FROM envelope")

MESSAGE_PAIRS_SQL = _over_versions(
    "SELECT doc_id, list_transform(recipients, lambda r: {'src': sender, 'dst': r}) AS pairs FROM envelope"
)

_MESSAGE_COLUMNS = """doc_id, path,
  regexp_extract(path, '^.+/(.+)/all_documents/([^/]+)$', 1) AS mailbox,
  regexp_extract(path, '^.+/(.+)/all_documents/([^/]+)$', 2) AS file_name,
  sender, sender_name, subject, n_subject_headers, recipients, body"""

MESSAGE_TABLE_SQL = _over_current(f"SELECT {_MESSAGE_COLUMNS} FROM envelope")

HEADER_KEY_COUNTS_SQL = _over_current("""SELECT key, count(*)::BIGINT AS n_headers, count(DISTINCT doc_id)::BIGINT AS n_messages
FROM (SELECT doc_id, unnest(headers).key AS key FROM parsed) GROUP BY key""")

STRIP_MARKUP_SQL = _over_current("SELECT doc_id, text FROM marked")

TOKENIZE_SQL = _over_current("SELECT doc_id, tokens FROM kept")

REMOVE_STOP_WORDS_SQL = _over_current("SELECT doc_id, kept FROM kept")

MESSAGE_WORD_COUNT_SQL = _over_current("SELECT doc_id, len(kept)::INTEGER AS n_words FROM kept")

_TOTALS = """totals AS (
  SELECT sender, arg_min(sender_name, doc_id) AS sender_name, count(*)::BIGINT AS n_messages,
    sum(len(kept))::BIGINT AS n_words_total
  FROM kept GROUP BY sender
),
distinct_recipients AS (
  SELECT sender, count(DISTINCT r)::BIGINT AS n_distinct_recipients
  FROM (SELECT sender, unnest(recipients) AS r FROM envelope) GROUP BY sender
)"""

SENDER_TOTALS_SQL = _over_current(f""", {_TOTALS}
SELECT sender, sender_name, n_messages, n_words_total FROM totals""")

SENDER_AVG_WORDS_SQL = _over_current(f""", {_TOTALS}
SELECT sender, (n_words_total // (n_messages + 1))::BIGINT AS avg_words_smoothed,
  n_words_total / n_messages AS avg_words FROM totals""")

SENDER_DISTINCT_RECIPIENTS_SQL = _over_current(f""", {_TOTALS}
SELECT t.sender, coalesce(d.n_distinct_recipients, 0)::BIGINT AS n_distinct_recipients
FROM totals t LEFT JOIN distinct_recipients d USING (sender)""")

SENDER_SUMMARY_SQL = _over_current(f""", {_TOTALS}
SELECT t.sender, t.sender_name, t.n_messages,
  (t.n_words_total // (t.n_messages + 1))::BIGINT AS avg_words_smoothed,
  t.n_words_total / t.n_messages AS avg_words,
  coalesce(d.n_distinct_recipients, 0)::BIGINT AS n_distinct_recipients
FROM totals t LEFT JOIN distinct_recipients d USING (sender)""")

TOP_SENDERS_SQL = _over_current("""SELECT row_number() OVER (ORDER BY n_messages DESC, sender)::INTEGER AS rank, sender, n_messages
FROM (SELECT sender, count(*)::BIGINT AS n_messages FROM envelope GROUP BY sender)
ORDER BY n_messages DESC, sender LIMIT 10""")

MAILBOX_MESSAGE_COUNTS_SQL = _over_current("""SELECT regexp_extract(path, '^.+/(.+)/all_documents/([^/]+)$', 1) AS mailbox,
  count(*)::BIGINT AS n_messages, count(DISTINCT sender)::BIGINT AS n_distinct_senders
FROM envelope GROUP BY 1""")

_OCCURRENCES = """, occurrences AS (
  SELECT doc_id, (i - 1)::INTEGER AS pos, sender AS src, r AS dst
  FROM (SELECT doc_id, sender, unnest(recipients) AS r, generate_subscripts(recipients, 1) AS i FROM envelope)
),
edges AS (SELECT src, dst, count(*)::BIGINT AS weight FROM occurrences GROUP BY src, dst)"""

EDGE_OCCURRENCES_SQL = _over_current(_OCCURRENCES + "\nSELECT doc_id, pos, src, dst FROM occurrences")

WEIGHTED_EDGES_SQL = _over_current(_OCCURRENCES + "\nSELECT src, dst, weight FROM edges")

SENT_EDGES_SQL = _over_current(_OCCURRENCES + "\nSELECT src AS address, dst AS peer, weight FROM edges")

RECEIVED_EDGES_SQL = _over_current(_OCCURRENCES + "\nSELECT dst AS address, src AS peer, weight FROM edges")

ADDRESS_DEGREES_SQL = _over_current(_OCCURRENCES + """
SELECT address, sum(od)::BIGINT AS out_degree, sum(ow)::BIGINT AS out_weight,
  sum(idg)::BIGINT AS in_degree, sum(iw)::BIGINT AS in_weight
FROM (
  SELECT src AS address, 1 AS od, weight AS ow, 0 AS idg, 0 AS iw FROM edges
  UNION ALL
  SELECT dst AS address, 0, 0, 1, weight FROM edges
) GROUP BY address""")

MUTUAL_EDGES_SQL = _over_current(_OCCURRENCES + """
SELECT f.src AS a, f.dst AS b, f.weight AS weight_ab, r.weight AS weight_ba
FROM edges f JOIN edges r ON f.src = r.dst AND f.dst = r.src
WHERE f.src < f.dst""")

HEAVY_RECIPIENTS_SQL = _over_current(_OCCURRENCES + """
SELECT dst, count(*)::BIGINT AS est_mentions FROM occurrences GROUP BY dst
HAVING count(*) >= 0.01 * (SELECT count(*) FROM occurrences)""")

# When each current file was sent: a UTC timestamp from its last Date header, null if that can't be read.
_SENT = rf"""sent AS (
  SELECT doc_id, CASE WHEN regexp_matches(value, '^([A-Za-z]+, *)?[0-9]{{1,2}} +[A-Z][a-z]{{2}} +[0-9]{{4}} +[0-9:]{{8}} +[+-][0-9]{{4}}( *\(.*\))?$')
    THEN try_strptime(regexp_replace(regexp_replace(value, '^[A-Za-z]+, *', ''), ' *[+-][0-9]{{4}}( *\(.*\))?$', ''), '%d %b %Y %H:%M:%S')
      - to_minutes((sign || '1')::BIGINT * (offset_hours::BIGINT * 60 + offset_minutes::BIGINT)) END AS sent
  FROM (
    SELECT doc_id, value, regexp_extract(value, '([+-])[0-9]{{4}}( *\(.*\))?$', 1) AS sign,
      regexp_extract(value, '[+-]([0-9]{{2}})[0-9]{{2}}( *\(.*\))?$', 1) AS offset_hours,
      regexp_extract(value, '[+-][0-9]{{2}}([0-9]{{2}})( *\(.*\))?$', 1) AS offset_minutes
    FROM (SELECT doc_id, trim(coalesce(list_filter(headers, lambda h: h.key = 'Date')[-1].value, ''), {_WS}) AS value FROM envelope)
  )
)"""

DAILY_MESSAGE_VOLUME_SQL = _over_current(f""", {_SENT}
SELECT sent::DATE AS day, count(*)::BIGINT AS n_messages FROM sent GROUP BY 1""")

_CLASSIFIED = rf"""classified AS (
  SELECT doc_id, path,
    CASE
      WHEN NOT {_SCOPE} THEN 'out_of_scope'
      WHEN rank() OVER (PARTITION BY path ORDER BY modified DESC NULLS LAST, doc_id DESC) > 1 THEN 'superseded'
      WHEN trim(content, {_WS}) = '' THEN 'empty'
      WHEN NOT coalesce(list_bool_or(list_transform(
        (CASE WHEN coalesce(list_position(tl, ''), 0) > 0 THEN tl[1:coalesce(list_position(tl, ''), 0) - 1] ELSE tl END),
        lambda l: contains(l, ':'))), false) THEN 'no_headers'
    END AS reason
  FROM (
    SELECT v.*, list_transform(
      regexp_split_to_array(regexp_replace(content, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r'),
      lambda x: trim(x, {_WS})) AS tl
    FROM versions v
  )
)"""

MAIL_QUARANTINE_SQL = f"""WITH {_VERSIONS},
{_CLASSIFIED}
SELECT doc_id, path, reason FROM classified WHERE reason IS NOT NULL"""

MAIL_INGEST_SQL = f"""WITH {_VERSIONS},
{_CLASSIFIED},
accepted AS (SELECT v.* FROM versions v JOIN classified c USING (doc_id) WHERE c.reason IS NULL),
{_chain('accepted')}
SELECT {_MESSAGE_COLUMNS} FROM envelope"""

MAIL_UPSERT_SQL = f"""WITH {_VERSIONS},
{_CURRENT}
SELECT c.path, c.doc_id, c.modified, n.n_versions
FROM current_files c JOIN (
  SELECT path, count(*)::BIGINT AS n_versions FROM versions WHERE {_SCOPE} GROUP BY path
) n USING (path)"""

STREAM_HOURLY_MAILBOX_VOLUME_SQL = f"""WITH {_VERSIONS}
SELECT regexp_extract(path, '^.+/(.+)/all_documents/([^/]+)$', 1) AS mailbox,
  date_trunc('hour', modified) AS window_start, count(*)::BIGINT AS n_files
FROM versions WHERE {_SCOPE} AND modified IS NOT NULL
GROUP BY 1, 2"""
