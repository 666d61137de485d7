"""Brute-force DuckDB reference queries used to test some of this package's jobs."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
  doc_id = keep_id AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
WINDOW equal AS (PARTITION BY folded)
"""

SIMILAR_DOCUMENTS = rf"""
WITH RECURSIVE texts AS (
  SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(words[n:n + 2], ' ') FOR n IN range(1, greatest(len(words) - 1, 2))])
    AS shingle
  FROM texts WHERE len(words) > 0
), sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlaps_by_pair AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS MATERIALIZED (
  SELECT a, b FROM overlaps_by_pair JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id FROM reached JOIN sizes USING (doc_id)
GROUP BY 1, 2
"""

# Ground truth for measuring the recall of the approximate nearest neighbour search.
EXACT_NEIGHBOURS = """
SELECT q.vec_id AS query_id, c.vec_id,
  list_distance(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
FROM embeddings q JOIN embeddings c ON c.vec_id != q.vec_id WHERE q.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score, c.vec_id) <= 10
"""
