"""DuckDB SQL fragments shared by the reference SQL of the jobs.

The jobs' reference SQL restates what each job returns, in DuckDB over the
same input tables, so that tests can compare the Spark plans with an
independent formulation.  DuckDB's regular expressions are ASCII by default
and its ``lower`` differs from Python's and Java's on dotted capital I and
final sigma, so those cases are written out here.
"""

from __future__ import annotations

# A run of whitespace as Python's str.split() sees it.
SQL_WS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
          r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+")


def sql_lower(expr: str) -> str:
    """Full Unicode lower-casing: dotted capital I and final sigma as Python does."""
    dotted = f"replace({expr}, 'İ', 'i' || chr(775))"
    final = rf"regexp_replace({dotted}, '(\p{{L}})Σ([^\p{{L}}]|$)', '\1ς\2', 'g')"
    return f"lower({final})"


# The 32 printable ASCII punctuation characters, quoted for SQL.
SQL_PUNCT = "'!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~'"

# The stop list as one list value; queries cross join it and read ``sl``.
STOPS_CTE = """stops AS (
  SELECT coalesce(list(DISTINCT lower(trim(term))), []) AS sl FROM stop_terms
  WHERE list_name = 'english')"""

NEWS_CTE = STOPS_CTE + """,
news AS (
  SELECT DISTINCT post_id AS doc_id, coalesce(raw_text, '') AS text,
         group_name AS label, subset AS split
  FROM news_posts)"""



def sql_tokens(expr: str) -> str:
    """The graph tokenizer of ``expr``; needs the stop list ``sl`` in scope."""
    return (f"list_filter(list_transform(regexp_split_to_array({sql_lower(expr)}, '{SQL_WS}'), "
            f"lambda p: trim(p, {SQL_PUNCT})), "
            f"lambda t: length(t) >= 2 AND NOT list_contains(sl, t))")


TOKENS_CTE = NEWS_CTE + f""",
tok AS (
  SELECT doc_id, label, split, {sql_tokens('text')} AS tokens
  FROM news, stops),
pos AS (
  SELECT doc_id, split, unnest(tokens) AS term,
         unnest(range(len(tokens)))::INTEGER AS pos
  FROM tok)"""

VOCAB_CTE = TOKENS_CTE + """,
counts AS (SELECT term, count(*) AS freq FROM pos WHERE split = 'train' GROUP BY term),
real AS (
  SELECT term, (row_number() OVER (ORDER BY freq DESC, term) - 1)::INTEGER AS term_id, freq
  FROM counts WHERE freq >= 5 ORDER BY freq DESC, term LIMIT 10000),
vsize AS (SELECT count(*) AS V FROM real)"""

COOC_CTE = VOCAB_CTE + """,
kpos AS (
  SELECT p.doc_id, r.term_id,
         row_number() OVER (PARTITION BY p.doc_id ORDER BY p.pos) AS i
  FROM pos p JOIN real r USING (term) WHERE p.split = 'train'),
cooc AS (
  SELECT term_a, term_b, sum(c)::BIGINT AS n FROM (
    SELECT x.term_id AS term_a, y.term_id AS term_b, 1 AS c
    FROM kpos x JOIN kpos y ON x.doc_id = y.doc_id AND y.i - x.i BETWEEN 1 AND 5
    UNION ALL
    SELECT y.term_id, x.term_id, 1
    FROM kpos x JOIN kpos y ON x.doc_id = y.doc_id AND y.i - x.i BETWEEN 1 AND 5)
  GROUP BY term_a, term_b),
total AS (SELECT sum(n) AS T FROM cooc),
pmi AS (
  SELECT c.term_a, c.term_b,
         ln(c.n::DOUBLE * t.T / (a.freq::DOUBLE * b.freq)) AS pmi
  FROM cooc c, total t, real a, real b
  WHERE a.term_id = c.term_a AND b.term_id = c.term_b)"""

NODES_CTE = COOC_CTE + """,
occ AS (SELECT p.doc_id, r.term_id, p.pos FROM pos p JOIN real r USING (term)),
nodes0 AS (
  SELECT doc_id, term_id, min(pos) AS first, list(pos ORDER BY pos) AS positions,
         count(*)::INTEGER AS count
  FROM occ GROUP BY doc_id, term_id),
nodes AS (
  SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY first) - 1)::INTEGER AS node,
         term_id, positions, count
  FROM nodes0),
nocc AS (SELECT n.doc_id, n.node, n.term_id, unnest(n.positions) AS pos FROM nodes n),
linked AS (
  SELECT x.doc_id, x.node AS a, y.node AS b, min(x.term_id) AS ta, min(y.term_id) AS tb,
         min(abs(x.pos - y.pos)) AS d
  FROM nocc x JOIN nocc y ON x.doc_id = y.doc_id AND x.node <> y.node
       AND abs(x.pos - y.pos) <= 5
  GROUP BY x.doc_id, x.node, y.node),
pmi_edges AS (
  SELECT l.doc_id, l.a::INTEGER AS src, l.b::INTEGER AS dst, 'pmi' AS kind, 2 AS mult,
         coalesce(p.pmi, 0.0) / (l.d + 1) AS weight
  FROM linked l LEFT JOIN pmi p ON p.term_a = l.ta AND p.term_b = l.tb
  WHERE coalesce(p.pmi, 0.0) > 0.1),
ncount AS (SELECT doc_id, count(*) AS n FROM nodes GROUP BY doc_id),
fallback AS (
  SELECT c.doc_id, s.src::INTEGER AS src, t.dst::INTEGER AS dst, 'fallback' AS kind, 1 AS mult,
         CASE WHEN s.src = t.dst THEN 1.0 ELSE 0.0 END AS weight
  FROM ncount c, LATERAL (SELECT unnest(range(c.n)) AS src) s,
       LATERAL (SELECT unnest(range(c.n)) AS dst) t
  WHERE c.doc_id NOT IN (SELECT doc_id FROM pmi_edges)),
soft AS (
  SELECT doc_id, src, dst, kind, mult,
         exp(weight) / sum(mult * exp(weight)) OVER (PARTITION BY doc_id) AS weight
  FROM (SELECT * FROM pmi_edges UNION ALL SELECT * FROM fallback))"""

SCORED_CTE = """latest AS (
  SELECT run_id, doc_id, label_id, probabilities, scored_at FROM predictions
  QUALIFY row_number() OVER (PARTITION BY run_id, doc_id
                             ORDER BY scored_at DESC, probabilities DESC) = 1),
marked AS (
  SELECT *, label_id IS NOT NULL
            AND len(list_filter(probabilities, lambda x: x <> 0)) > 0 AS ok
  FROM latest),
scored AS (
  SELECT run_id, doc_id, label_id, probabilities,
         (list_position(probabilities, list_max(probabilities)) - 1)::INTEGER AS pred_id,
         list_max(probabilities) AS confidence
  FROM marked WHERE ok),
dropped AS (
  SELECT run_id, sum(CASE WHEN ok THEN 0 ELSE 1 END)::BIGINT AS n_dropped
  FROM marked GROUP BY run_id),
t AS (
  SELECT run_id, label_id AS c, count(*) AS n_true,
         sum(CASE WHEN pred_id = label_id THEN 1 ELSE 0 END) AS tp
  FROM scored GROUP BY run_id, label_id),
pr AS (SELECT run_id, pred_id AS c, count(*) AS n_pred FROM scored GROUP BY run_id, pred_id),
cs AS (
  SELECT coalesce(t.run_id, pr.run_id) AS run_id, coalesce(t.c, pr.c) AS c,
         coalesce(tp, 0) AS tp, coalesce(n_true, 0) AS n_true, coalesce(n_pred, 0) AS n_pred
  FROM t FULL JOIN pr ON t.run_id = pr.run_id AND t.c = pr.c),
m AS (
  SELECT *, CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0.0 END AS prec,
            CASE WHEN n_true > 0 THEN tp / n_true ELSE 0.0 END AS rec
  FROM cs),
cls AS (
  SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1
  FROM m)"""

REVIEWS_CTE = f"""reviews AS (
  SELECT DISTINCT row_id AS doc_id, text,
         lower(regexp_replace(label, '^{SQL_WS}|{SQL_WS}$', '', 'g')) AS label
  FROM review_rows
  WHERE text IS NOT NULL AND regexp_replace(text, '^{SQL_WS}', '') <> ''
    AND label IS NOT NULL),
classes AS (SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS label_id
            FROM (SELECT DISTINCT label FROM reviews))"""

# Final edge set of the layer probes: pruned edges plus virtual-node loops,
# and node states from the probe embedding of width 4.
LAYER_CTE = NODES_CTE + """,
tot AS (SELECT *, sum(mult) OVER (PARTITION BY doc_id) AS total FROM soft),
ranked AS (
  SELECT *, coalesce(sum(mult) OVER (PARTITION BY doc_id, src
                       ORDER BY round(weight, 9) DESC, dst, kind
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM tot WHERE total > 1500),
sparse AS (
  SELECT doc_id, src, dst, mult FROM tot WHERE total <= 1500
  UNION ALL
  SELECT doc_id, src, dst, least(mult, 10 - before) FROM ranked WHERE before < 10),
edges AS (
  SELECT * FROM sparse
  UNION ALL
  SELECT doc_id, i, i, CASE WHEN i = n THEN n ELSE 1 END
  FROM (SELECT doc_id, n, unnest(range(n + 1)) AS i FROM ncount WHERE n > 1)),
feat AS (
  SELECT n.doc_id, n.node, n.term_id, (n.count / len(t.tokens)) * ln(v.V / (r.freq + 1)) AS x
  FROM nodes n JOIN tok t USING (doc_id) JOIN real r USING (term_id), vsize v
  UNION ALL SELECT doc_id, n::INTEGER, NULL, 0.0 FROM ncount WHERE n > 1),
h0 AS (
  SELECT doc_id, node, k,
         CASE WHEN term_id IS NULL THEN k / 10
              ELSE x * ((((3 * term_id + 7 * k) % 11) - 5) / 10) + k / 10 END AS v
  FROM feat, (SELECT unnest(range(4)) AS k)),
nl AS (SELECT doc_id, src, dst, mult FROM edges WHERE src <> dst),
deg AS (
  SELECT f.doc_id, f.node, 1 + coalesce(sum(nl.mult), 0) AS d
  FROM feat f LEFT JOIN nl ON nl.doc_id = f.doc_id AND nl.dst = f.node
  GROUP BY f.doc_id, f.node)"""


def gcn_step(src: str, dst: str) -> str:
    """A CTE ``dst`` holding one identity-weight convolution of long states ``src``."""
    return f"""{dst} AS (
  SELECT doc_id, node, k, sum(c) AS v FROM (
    SELECT h.doc_id, h.node, h.k, h.v / d.d AS c FROM {src} h JOIN deg d USING (doc_id, node)
    UNION ALL
    SELECT e.doc_id, e.dst, h.k, e.mult * h.v / sqrt(ds.d * dd.d)
    FROM nl e JOIN {src} h ON h.doc_id = e.doc_id AND h.node = e.src
    JOIN deg ds ON ds.doc_id = e.doc_id AND ds.node = e.src
    JOIN deg dd ON dd.doc_id = e.doc_id AND dd.node = e.dst)
  GROUP BY doc_id, node, k)"""


def as_vectors(src: str) -> str:
    return f"SELECT doc_id, node, list(v ORDER BY k) AS h FROM {src} GROUP BY doc_id, node"


def pooled(src: str) -> str:
    return (f"SELECT doc_id, list(v ORDER BY k) AS g FROM "
            f"(SELECT doc_id, k, avg(v) AS v FROM {src} GROUP BY doc_id, k) GROUP BY doc_id")
