"""Reference SQL (DuckDB) for the count-matrix, vocabulary and given-model topic queries.

Tables are registered as views under their names (``vector_lines``, ``vocab_lines``,
``topic_weights``). Scores are sums of products; they are compared after rounding.
"""

from __future__ import annotations

# Space, tab, CR and LF: trimmed from count-matrix and vocabulary lines.
_LWS = "(' ' || chr(9) || chr(13) || chr(10))"

_NUMBER_LINE = r"^[+-]?[0-9]+(\.[0-9]+)?( [+-]?[0-9]+(\.[0-9]+)?)*$"

_CHECKED = f"""width AS (SELECT count(*) AS n FROM vocab_lines),
checked AS (
  SELECT line_no, line, trim(line, {_LWS}) AS t,
    CASE
      WHEN trim(line, {_LWS}) = '' THEN 'empty'
      WHEN NOT regexp_full_match(trim(line, {_LWS}), '{_NUMBER_LINE}') THEN 'bad_number'
      WHEN len(string_split(trim(line, {_LWS}), ' ')) <> (SELECT n FROM width) THEN 'wrong_width'
    END AS reason
  FROM vector_lines
),
valid AS (
  SELECT line_no, list_transform(string_split(t, ' '), lambda x: x::DOUBLE) AS vals
  FROM checked WHERE reason IS NULL
)"""

_MODEL = f"""weights AS (SELECT DISTINCT topic, term_id, weight FROM topic_weights),
k AS (SELECT count(DISTINCT topic) AS k FROM weights),
vocab AS (SELECT line_no AS term_id, trim(line, {_LWS}) AS term FROM vocab_lines),
top AS (
  SELECT topic, rank, term_id, weight FROM (
    SELECT topic, term_id, weight,
      row_number() OVER (PARTITION BY topic ORDER BY weight DESC, term_id) AS rank
    FROM weights
  ) WHERE rank <= (SELECT k FROM k)
),
labels AS (
  SELECT t.topic, string_agg(v.term, ' ' ORDER BY t.rank) AS label
  FROM top t JOIN vocab v ON v.term_id = t.term_id GROUP BY t.topic
)"""

_SCORES = """cells AS (
  SELECT line_no, (i - 1)::INTEGER AS term_id, c
  FROM (SELECT line_no, unnest(vals) AS c, generate_subscripts(vals, 1) AS i FROM valid)
  WHERE c <> 0
),
topics AS (SELECT DISTINCT topic FROM weights),
scores AS (
  SELECT d.line_no, t.topic,
    coalesce((SELECT sum(c.c * w.weight) FROM cells c JOIN weights w ON w.term_id = c.term_id
              WHERE c.line_no = d.line_no AND w.topic = t.topic), 0.0) AS score
  FROM valid d, topics t
),
dominant AS (
  SELECT line_no, topic, score FROM (
    SELECT line_no, topic, score,
      row_number() OVER (PARTITION BY line_no ORDER BY score DESC, topic) AS r
    FROM scores
  ) WHERE r = 1
),
row_index AS (
  SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS row_index FROM vector_lines
)"""

VECTOR_TEXT_SCAN_SQL = f"WITH {_CHECKED}\nSELECT line_no, vals AS values FROM valid"

VECTOR_FILE_VALIDATION_SQL = f"WITH {_CHECKED}\nSELECT line_no, line, reason FROM checked WHERE reason IS NOT NULL"

VOCABULARY_SCAN_SQL = f"SELECT line_no AS term_id, trim(line, {_LWS}) AS term FROM vocab_lines"

ROW_INDEX_SQL = "SELECT line_no, (row_number() OVER (ORDER BY line_no) - 1)::BIGINT AS row_index FROM vector_lines"

TOPIC_TOP_TERMS_SQL = f"WITH {_MODEL}\nSELECT topic, rank::INTEGER AS rank, term_id, weight FROM top"

TOPIC_LABELS_SQL = f"WITH {_MODEL}\nSELECT topic, label FROM labels"

TOPIC_REPORT_SQL = f"""WITH {_MODEL}
SELECT 'ids' AS section, (topic + 1)::INTEGER AS topic_no,
  'Topic ' || (topic + 1) || ' : ' || string_agg(term_id::VARCHAR, ', ' ORDER BY rank) AS line
FROM top GROUP BY topic
UNION ALL
SELECT 'words', (topic + 1)::INTEGER, 'Topic ' || (topic + 1) || ' : ' || label FROM labels"""

DOC_TOPIC_SCORES_SQL = f"WITH {_CHECKED},\n{_MODEL},\n{_SCORES}\nSELECT line_no, topic, score FROM scores"

DOC_DOMINANT_TOPIC_SQL = f"WITH {_CHECKED},\n{_MODEL},\n{_SCORES}\nSELECT line_no, topic, score FROM dominant"

DOC_DOMINANT_TOPIC_LAST_RISE_SQL = f"""WITH {_CHECKED},
{_MODEL},
{_SCORES}
SELECT line_no, coalesce(max(CASE WHEN score > prev THEN topic END), 0)::INTEGER AS topic
FROM (
  SELECT line_no, topic, score, lag(score, 1, 0.0) OVER (PARTITION BY line_no ORDER BY topic) AS prev
  FROM scores
) GROUP BY line_no"""

DOC_TOPIC_LABELS_SQL = f"""WITH {_CHECKED},
{_MODEL},
{_SCORES}
SELECT r.row_index + 1 AS doc_no, d.topic, l.label
FROM dominant d JOIN row_index r USING (line_no) JOIN labels l ON l.topic = d.topic"""

DOC_TOPIC_EXPORT_SQL = f"""WITH {_CHECKED},
{_MODEL},
{_SCORES}
SELECT r.row_index + 1 AS doc_no, (r.row_index + 1) || '-->' || l.label AS line
FROM dominant d JOIN row_index r USING (line_no) JOIN labels l ON l.topic = d.topic"""

TOPIC_DOCUMENT_COUNTS_SQL = f"""WITH {_CHECKED},
{_MODEL},
{_SCORES}
SELECT t.topic, count(d.line_no)::BIGINT AS n_documents
FROM topics t LEFT JOIN dominant d ON d.topic = t.topic GROUP BY t.topic"""

TOPIC_MODEL_SAVE_SQL = "SELECT DISTINCT topic, term_id, weight FROM topic_weights"

TOPIC_MODEL_LOAD_SQL = f"""WITH {_MODEL}
SELECT w.topic, w.term_id, v.term, w.weight FROM weights w LEFT JOIN vocab v ON v.term_id = w.term_id"""
