"""Expected results as SQL (DuckDB dialect) for the jobs whose output SQL can state.

Each constant is a complete statement over the input tables registered as
views under their own names (posts, lexicon, stop_terms, topic_requests,
training_posts).  The test suite runs them next to the Spark jobs and
compares the rows.  Shared steps are written once as CTE fragments.
"""

from __future__ import annotations

# The cleaning pattern of postlens.functions.text.CLEAN_PATTERN, as a SQL literal.
CLEAN_PATTERN_SQL = (
    r"'@[A-Za-z0-9]+|[A-Za-z0-9][\p{L}\p{N}_]*://[^\t-\r\x1c-\x1f\x85\p{Z}]+|[^A-Za-z0-9]'"
)

NEGATORS_SQL = "('no', 'not', 'never')"

CURRENT = """
current_posts AS (
    SELECT post_id, created_at, ingested_at, lang, "user", full_text, retweeted_status
    FROM (SELECT *, row_number() OVER (
              PARTITION BY post_id
              ORDER BY ingested_at DESC, full_text DESC NULLS LAST,
                       retweeted_status.full_text DESC NULLS LAST,
                       "user".screen_name DESC NULLS LAST, "user".id DESC NULLS LAST,
                       lang DESC NULLS LAST, created_at DESC NULLS LAST,
                       retweeted_status.id DESC NULLS LAST,
                       retweeted_status.user_screen_name DESC NULLS LAST,
                       "user" IS NOT NULL DESC, retweeted_status IS NOT NULL DESC) AS rn
          FROM posts)
    WHERE rn = 1
)"""

PREPARED = CURRENT + """,
prepared AS (
    SELECT post_id, created_at, lang, "user".screen_name AS author,
           coalesce(retweeted_status.full_text, full_text) AS raw_text,
           replace(coalesce(retweeted_status.full_text, full_text), chr(10), '') AS text
    FROM current_posts
),
search_terms AS (
    SELECT post_id, list_transform(regexp_extract_all(raw_text, '[A-Za-z0-9]+'),
                                   lambda t: lower(t)) AS terms
    FROM prepared
)"""


def _clean(expr: str) -> str:
    return (f"trim(regexp_replace(regexp_replace({expr}, {CLEAN_PATTERN_SQL}, ' ', 'g'), "
            f"' +', ' ', 'g'))")


def _tokens(expr: str) -> str:
    return f"list_filter(string_split_regex(lower({expr}), '\\s+'), lambda t: t <> '')"


def scoring(source: str, key: str, prefix: str) -> str:
    """CTEs ``{prefix}_scores(key, polarity, n_hits, n_negated)`` over ``source(key, clean_text)``."""
    p = prefix
    return f"""
{p}_tokens AS (
    SELECT {key}, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos, len(toks) AS n
    FROM (SELECT {key}, {_tokens('clean_text')} AS toks FROM {source})
),
{p}_entries AS (
    SELECT t.*, l.polarity, l.intensity, coalesce(l.is_modifier, false) AS is_mod,
           l.word IS NOT NULL AS is_lex
    FROM {p}_tokens t LEFT JOIN lexicon l ON t.tok = l.word
),
{p}_ctx AS (
    SELECT *,
        coalesce(lag(is_mod) OVER w, false) AS prev_mod,
        lag(intensity) OVER w AS prev_intensity,
        lag(tok, 1) OVER w AS prev_tok,
        lag(tok, 2) OVER w AS prev2_tok,
        min(CASE WHEN NOT is_mod THEN pos END) OVER f AS next_plain,
        first_value(CASE WHEN NOT is_mod THEN is_lex END IGNORE NULLS) OVER f AS next_plain_lex
    FROM {p}_entries
    WINDOW w AS (PARTITION BY {key} ORDER BY pos),
           f AS (PARTITION BY {key} ORDER BY pos
                 ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
),
{p}_hits AS (
    SELECT *,
        is_lex AND (NOT is_mod OR CASE
            WHEN next_plain IS NULL THEN (n - pos + 1) % 2 = 1
            WHEN next_plain_lex THEN (next_plain - pos) % 2 = 0
            ELSE (next_plain - pos) % 2 = 1 END) AS is_hit,
        coalesce(prev_tok IN {NEGATORS_SQL}, false)
            OR (prev_mod AND coalesce(prev2_tok IN {NEGATORS_SQL}, false)) AS negated
    FROM {p}_ctx
),
{p}_values AS (
    SELECT {key}, negated,
        (CASE WHEN negated THEN -0.5 ELSE 1.0 END) *
        (CASE WHEN prev_mod THEN greatest(-1.0, least(1.0, CASE WHEN negated
                  THEN polarity / prev_intensity ELSE polarity * prev_intensity END))
              ELSE polarity END) AS value
    FROM {p}_hits WHERE is_hit
),
{p}_scores AS (
    SELECT {key}, round(avg(value), 9) AS polarity, count(*) AS n_hits,
           count(*) FILTER (WHERE negated) AS n_negated
    FROM {p}_values GROUP BY {key}
)"""


def _category(expr: str) -> str:
    return (f"CASE WHEN {expr} < 0 THEN 'negative' WHEN {expr} > 0 THEN 'positive' "
            f"WHEN {expr} = 0 THEN 'neutral' END")


# Labelled posts of any language (label rules except the language filter).
LABELLED = PREPARED + """,
complete_posts AS (
    SELECT *, """ + _clean("text") + """ AS clean_text
    FROM prepared
    WHERE author IS NOT NULL AND author <> '' AND text IS NOT NULL AND text <> ''
),
cleaned AS (SELECT * FROM complete_posts WHERE clean_text <> '')""" + "," + scoring(
    "cleaned", "post_id", "post") + """,
labelled_any AS (
    SELECT c.post_id, c.created_at, c.lang, c.author, c.text, c.raw_text, c.clean_text,
           coalesce(s.polarity, 0.0) AS polarity,
           """ + _category("coalesce(s.polarity, 0.0)") + """ AS category
    FROM cleaned c LEFT JOIN post_scores s USING (post_id)
),
labelled AS (SELECT * FROM labelled_any WHERE lang = 'en'),
categories AS (SELECT * FROM (VALUES ('positive'), ('negative'), ('neutral')) v(category))"""


def _matches(terms_list: str) -> str:
    return f"list_has_all(st.terms, {terms_list})"


def _shares(filtered: str) -> str:
    return f"""
counted AS (SELECT category, count(*) AS n FROM {filtered} GROUP BY category),
total AS (SELECT count(*) AS total FROM {filtered})
SELECT c.category, coalesce(counted.n, 0)::BIGINT AS n,
       round(100.0 * coalesce(counted.n, 0) / nullif(total.total, 0), 6) AS pct
FROM categories c LEFT JOIN counted USING (category), total"""


SPARK_TERMS = "['spark']"

CURRENT_POSTS_SQL = "WITH " + CURRENT + "\nSELECT * FROM current_posts"

RESOLVE_REPOSTS_SQL = "WITH " + CURRENT + """
SELECT post_id, "user".screen_name AS author,
       coalesce(retweeted_status.full_text, full_text) AS text,
       retweeted_status IS NOT NULL AS is_repost, retweeted_status.id AS original_id
FROM current_posts"""

CLEAN_POST_TEXT_SQL = "WITH " + CURRENT + """
SELECT post_id, """ + _clean("replace(full_text, chr(10), '')") + """ AS clean_text
FROM current_posts"""

SEARCH_POSTS_SQL = "WITH " + PREPARED + """
SELECT p.post_id, p.created_at, p.author, p.raw_text AS text
FROM prepared p JOIN search_terms st USING (post_id)
WHERE p.lang = 'en' AND """ + _matches(SPARK_TERMS)

LATEST_POSTS_SQL = "WITH " + PREPARED + """
SELECT post_id, created_at,
       row_number() OVER (ORDER BY created_at DESC, post_id DESC)::INT AS rank
FROM prepared p JOIN search_terms st USING (post_id)
WHERE p.lang = 'en' AND """ + _matches(SPARK_TERMS) + """
ORDER BY created_at DESC, post_id DESC
LIMIT 300"""

LABEL_POSTS_SQL = "WITH " + LABELLED + """
SELECT post_id, author, text, clean_text, polarity, category FROM labelled"""

LABEL_STAGE_COUNTS_SQL = "WITH " + LABELLED + """
SELECT 'raw' AS stage, (SELECT count(*) FROM posts)::BIGINT AS n
UNION ALL SELECT 'current', (SELECT count(*) FROM current_posts)
UNION ALL SELECT 'english', (SELECT count(*) FROM prepared WHERE lang = 'en')
UNION ALL SELECT 'complete', (SELECT count(*) FROM complete_posts WHERE lang = 'en')
UNION ALL SELECT 'labelled', (SELECT count(*) FROM labelled)"""

CLASS_SHARES_SQL = "WITH " + LABELLED + """,
counted AS (SELECT category, count(*) AS n FROM labelled GROUP BY category),
total AS (SELECT count(*) AS total FROM labelled)
SELECT c.category, coalesce(counted.n, 0)::BIGINT AS n, total.total::BIGINT AS total,
       round(100.0 * coalesce(counted.n, 0) / nullif(total.total, 0), 6) AS pct
FROM categories c LEFT JOIN counted USING (category), total"""

TOPIC_POSTS = """,
topic_posts AS (
    SELECT l.* FROM labelled l JOIN search_terms st USING (post_id)
    WHERE """ + _matches(SPARK_TERMS) + """
),"""

TOPIC_LEXICON_SHARES_SQL = "WITH " + LABELLED + TOPIC_POSTS + _shares("topic_posts")

DAILY_TOPIC_SHARES_SQL = "WITH " + LABELLED + TOPIC_POSTS + """
daily AS (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, category FROM topic_posts),
days AS (SELECT day, count(*) AS total FROM daily GROUP BY day),
counted AS (SELECT day, category, count(*) AS n FROM daily GROUP BY day, category)
SELECT d.day, c.category, coalesce(counted.n, 0)::BIGINT AS n,
       round(100.0 * coalesce(counted.n, 0) / d.total, 6) AS pct
FROM days d CROSS JOIN categories c LEFT JOIN counted USING (day, category)"""

QUARANTINE_POSTS_SQL = """
WITH distinct_rows AS (
    SELECT post_id, ingested_at, "user", full_text, lang, count(*) AS copies
    FROM posts GROUP BY post_id, created_at, ingested_at, lang, "user", full_text,
                        retweeted_status
),
judged AS (
    SELECT *, max(ingested_at) OVER (PARTITION BY post_id) AS newest FROM distinct_rows
),
failed AS (
    SELECT post_id, ingested_at, 'no_author' AS reason, copies AS n FROM judged
        WHERE "user" IS NULL OR "user".screen_name IS NULL
    UNION ALL SELECT post_id, ingested_at, 'no_text', copies FROM judged
        WHERE full_text IS NULL OR length(translate(full_text,
              ' ' || chr(9) || chr(10) || chr(13) || chr(160), '')) = 0
    UNION ALL SELECT post_id, ingested_at, 'no_lang', copies FROM judged WHERE lang IS NULL
    UNION ALL SELECT post_id, ingested_at, 'copy', copies - 1 FROM judged WHERE copies > 1
    UNION ALL SELECT post_id, ingested_at, 'superseded', copies FROM judged
        WHERE ingested_at < newest
)
SELECT post_id, ingested_at, reason, sum(n)::BIGINT AS n
FROM failed GROUP BY post_id, ingested_at, reason"""

VALIDATE_LEXICON_SQL = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY word) AS occurrences FROM lexicon)
SELECT word, 'bad_word' AS reason FROM counted
    WHERE word IS NULL OR NOT regexp_full_match(word, '[a-z0-9]+')
UNION ALL SELECT word, 'duplicate' FROM counted WHERE word IS NOT NULL AND occurrences > 1
UNION ALL SELECT word, 'bad_polarity' FROM counted
    WHERE polarity IS NULL OR isnan(polarity) OR polarity < -1 OR polarity > 1
UNION ALL SELECT word, 'bad_intensity' FROM counted
    WHERE intensity IS NULL OR isnan(intensity) OR NOT intensity > 0
UNION ALL SELECT word, 'bad_flag' FROM counted WHERE is_modifier IS NULL"""

TRAINING_DOCS = """
docs AS (SELECT DISTINCT ON (doc_id) doc_id, clean_text, category FROM training_posts),
usable AS (SELECT * FROM docs
           WHERE clean_text IS NOT NULL AND clean_text <> '' AND category IS NOT NULL)"""

TOKENIZE_TEXT_SQL = "WITH " + TRAINING_DOCS + """
SELECT doc_id, """ + _tokens("clean_text") + """ AS tokens,
       len(""" + _tokens("clean_text") + """)::INT AS n_tokens
FROM docs WHERE clean_text IS NOT NULL"""

SCORE_POLARITY_SQL = "WITH " + TRAINING_DOCS + "," + scoring("docs", "doc_id", "doc") + """
SELECT d.doc_id,
       CASE WHEN d.clean_text IS NULL THEN NULL ELSE coalesce(s.polarity, 0.0) END AS polarity,
       CASE WHEN d.clean_text IS NULL THEN NULL
            ELSE """ + _category("coalesce(s.polarity, 0.0)") + """ END AS category
FROM docs d LEFT JOIN doc_scores s USING (doc_id)"""

INDEX_LABELS_SQL = "WITH " + TRAINING_DOCS + """,
counted AS (SELECT category, count(*) AS n FROM usable GROUP BY category)
SELECT category, n::BIGINT AS n,
       (row_number() OVER (ORDER BY n DESC, category) - 1)::DOUBLE AS label
FROM counted"""

LEXICON_COVERAGE_SQL = "WITH " + LABELLED + """,
lab_tokens AS (SELECT post_id, len(""" + _tokens("clean_text") + """) AS n_tokens FROM labelled)
SELECT count(*)::BIGINT AS n_posts,
       count(*) FILTER (WHERE coalesce(s.n_hits, 0) > 0)::BIGINT AS n_with_hits,
       coalesce(sum(t.n_tokens), 0)::BIGINT AS n_tokens,
       coalesce(sum(s.n_hits), 0)::BIGINT AS n_hits,
       coalesce(sum(s.n_negated), 0)::BIGINT AS n_negated,
       count(*) FILTER (WHERE l.category = 'neutral' AND coalesce(s.n_hits, 0) = 0)::BIGINT
           AS neutral_without_hits
FROM labelled l JOIN lab_tokens t USING (post_id) LEFT JOIN post_scores s USING (post_id)"""

NOISE = "t NOT IN ('https', 'co', 'amp') AND NOT regexp_full_match(t, '[0-9]+')"

STOP_REMOVED = """,
stops AS (SELECT list(term) AS stop_list FROM stop_terms),
stop_removed AS (
    SELECT l.post_id, l.category, l.created_at,
           list_filter(""" + _tokens("l.clean_text") + """,
                       lambda t: NOT list_contains(stops.stop_list, t)
                                 AND NOT list_contains(""" + SPARK_TERMS + """, t)) AS terms
    FROM {source} l, stops
),
noise_removed AS (
    SELECT post_id, category, created_at,
           list_filter(terms, lambda t: """ + NOISE + """) AS terms
    FROM stop_removed
)"""

REMOVE_STOP_TERMS_SQL = ("WITH " + LABELLED + STOP_REMOVED.format(source="labelled")
                         + "\nSELECT post_id, terms FROM stop_removed")

REMOVE_NOISE_TERMS_SQL = ("WITH " + LABELLED + STOP_REMOVED.format(source="labelled")
                          + "\nSELECT post_id, terms FROM noise_removed")

TOPIC_TERMS = "WITH " + LABELLED + TOPIC_POSTS.rstrip(",") + STOP_REMOVED.format(
    source="topic_posts")

TERM_COUNTS_SQL = TOPIC_TERMS + """
SELECT t AS term, count(*)::BIGINT AS n FROM (SELECT unnest(terms) AS t FROM noise_removed)
GROUP BY t"""

TOPIC_TERM_TRENDS_SQL = TOPIC_TERMS + """
SELECT day, t AS term, count(*)::BIGINT AS n
FROM (SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, unnest(terms) AS t
      FROM noise_removed)
GROUP BY day, t"""

CLASS_TERM_COUNTS_SQL = TOPIC_TERMS + """
SELECT category, t AS term, count(*)::BIGINT AS n
FROM (SELECT category, unnest(terms) AS t FROM noise_removed)
GROUP BY category, t"""


def _fold(counts: str, keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    on = " AND ".join([f"s.{c.strip()} = c.{c.strip()}" for c in keys.split(",")] if keys else [])
    on = (on + " AND ") if on else ""
    return f"""
folded AS (
    SELECT {('c.' + ', c.'.join(x.strip() for x in keys.split(',')) + ', ') if keys else ''}
           CASE WHEN s.term IS NOT NULL THEN s.term ELSE c.term END AS term, c.n
    FROM {counts} c
    LEFT JOIN {counts} s ON {on}c.term LIKE '%s' AND c.term NOT LIKE '%ss'
                         AND length(c.term) > 1 AND s.term = left(c.term, length(c.term) - 1)
),
folded_counts AS (SELECT {k}term, sum(n)::BIGINT AS n FROM folded GROUP BY {k}term)"""


FOLD_PLURALS_SQL = TOPIC_TERMS + """,
counts AS (SELECT t AS term, count(*) AS n FROM (SELECT unnest(terms) AS t FROM noise_removed)
           GROUP BY t),""" + _fold("counts") + """
SELECT term, n FROM folded_counts"""

TOP_TERMS_SQL = TOPIC_TERMS + """,
scoped AS (
    SELECT 'all' AS scope, terms FROM noise_removed
    UNION ALL SELECT category, terms FROM noise_removed WHERE category IN ('positive', 'negative')
),
counts AS (SELECT scope, t AS term, count(*) AS n
           FROM (SELECT scope, unnest(terms) AS t FROM scoped) GROUP BY scope, t),""" + _fold(
    "counts", "scope") + """,
ranked AS (
    SELECT scope, term, n,
           row_number() OVER (PARTITION BY scope ORDER BY n DESC, term) AS rank,
           max(n) OVER (PARTITION BY scope) AS top_n
    FROM folded_counts
)
SELECT scope, term, rank::INT AS rank, n, n / top_n AS weight FROM ranked WHERE rank <= 800"""


def _collocations(keys: str) -> str:
    k = f"{keys}, " if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    join_tot = f"USING ({keys})" if keys else "ON true"
    ll = ("({k} * ln(greatest({x}, 1e-10)) + ({n} - {k}) * ln(greatest(1 - {x}, 1e-10)))")

    def L(kk, nn, xx):
        return ll.format(k=kk, n=nn, x=xx)

    k1, n1, k2, n2 = "p.n", "ca.n", "(cb.n - p.n)", "(tot.total - ca.n)"
    p = "(cb.n::DOUBLE / tot.total)"
    p1 = "(p.n::DOUBLE / ca.n)"
    p2 = f"coalesce({k2}::DOUBLE / nullif({n2}, 0), 0.0)"
    score = f"2 * ({L(k1, n1, p1)} + {L(k2, n2, p2)} - {L(k1, n1, p)} - {L(k2, n2, p)})"
    using_a = f"USING ({keys}, a)" if keys else "USING (a)"
    using_b = f"USING ({keys}, b)" if keys else "USING (b)"
    return f""",
lists AS (SELECT {k}terms FROM stop_removed),
uni AS (SELECT {k}t AS term, count(*) AS n FROM (SELECT {k}unnest(terms) AS t FROM lists)
        GROUP BY {k}t),
tot AS (SELECT {k}sum(len(terms)) AS total FROM lists {grp}),
pairs AS (
    SELECT {k}pr.a AS a, pr.b AS b, count(*) AS n FROM (
        SELECT {k}unnest(list_transform(list_slice(terms, 1, len(terms) - 1),
                                        lambda x, i: {{'a': x, 'b': terms[i + 1]}})) AS pr
        FROM lists WHERE len(terms) > 1)
    GROUP BY {k}pr.a, pr.b
),
clean_pairs AS (
    SELECT * FROM pairs
    WHERE a NOT IN ('https', 'co', 'amp') AND NOT regexp_full_match(a, '[0-9]+')
      AND b NOT IN ('https', 'co', 'amp') AND NOT regexp_full_match(b, '[0-9]+')
),
scored AS (
    SELECT {('p.' + ', p.'.join(x.strip() for x in keys.split(',')) + ', ') if keys else ''}
           p.a || ' ' || p.b AS term, p.n::BIGINT AS n, {score} AS score
    FROM clean_pairs p
    JOIN (SELECT {k}term AS a, n FROM uni) ca {using_a}
    JOIN (SELECT {k}term AS b, n FROM uni) cb {using_b}
    JOIN tot {join_tot}
)
SELECT * FROM scored WHERE score > 30"""


COLLOCATIONS_SQL = TOPIC_TERMS + _collocations("")

CLASS_COLLOCATIONS_SQL = TOPIC_TERMS + _collocations("category")

PARSE_TOPIC_REQUESTS_SQL = """
SELECT request_id,
       coalesce(list_transform(regexp_extract_all(topic, '[A-Za-z0-9]+'), lambda t: lower(t)),
                []::VARCHAR[]) AS terms,
       len(coalesce(regexp_extract_all(topic, '[A-Za-z0-9]+'), []::VARCHAR[])) > 0 AS valid,
       coalesce(lang, 'en') AS lang_used, max_posts AS cap,
       CASE WHEN len(coalesce(regexp_extract_all(topic, '[A-Za-z0-9]+'), []::VARCHAR[])) > 0
            THEN NULL ELSE 'no_terms' END AS reason
FROM topic_requests"""

REQUESTS = """,
reqs AS (
    SELECT request_id, coalesce(lang, 'en') AS lang, max_posts AS cap,
           list_transform(regexp_extract_all(topic, '[A-Za-z0-9]+'), lambda t: lower(t)) AS terms
    FROM topic_requests
    WHERE len(coalesce(regexp_extract_all(topic, '[A-Za-z0-9]+'), []::VARCHAR[])) > 0
),
topics AS (SELECT DISTINCT lang, terms FROM reqs),
matches AS (
    SELECT t.lang, t.terms, p.post_id, p.created_at
    FROM topics t JOIN prepared p ON p.lang = t.lang
    JOIN search_terms st ON st.post_id = p.post_id
    WHERE list_has_all(st.terms, t.terms)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY lang, terms
                                 ORDER BY created_at DESC, post_id DESC) AS rnk
    FROM matches
),
req_posts AS (
    SELECT r.request_id, r.terms AS req_terms, m.post_id
    FROM reqs r JOIN ranked m ON m.lang = r.lang AND m.terms = r.terms
    WHERE r.cap IS NULL OR m.rnk <= r.cap
),
req_labelled AS (
    SELECT rp.request_id, rp.req_terms, l.* FROM req_posts rp
    JOIN labelled_any l USING (post_id)
)"""

REQUEST_SHARES_SQL = "WITH " + LABELLED + REQUESTS + """,
totals AS (SELECT request_id, count(*) AS total FROM req_labelled GROUP BY request_id),
counted AS (SELECT request_id, category, count(*) AS n FROM req_labelled
            GROUP BY request_id, category)
SELECT r.request_id, c.category, coalesce(counted.n, 0)::BIGINT AS n,
       coalesce(t.total, 0)::BIGINT AS total,
       round(100.0 * coalesce(counted.n, 0) / nullif(coalesce(t.total, 0), 0), 6) AS pct
FROM reqs r CROSS JOIN categories c
LEFT JOIN counted ON counted.request_id = r.request_id AND counted.category = c.category
LEFT JOIN totals t ON t.request_id = r.request_id"""

REQUEST_TOP_TERMS_SQL = "WITH " + LABELLED + REQUESTS + """,
stops AS (SELECT list(term) AS stop_list FROM stop_terms),
req_terms AS (
    SELECT request_id, list_filter(""" + _tokens("clean_text") + """,
        lambda t: NOT list_contains(stops.stop_list, t) AND NOT list_contains(req_terms, t)
                  AND """ + NOISE + """) AS terms
    FROM req_labelled, stops
),
counts AS (SELECT request_id, t AS term, count(*) AS n
           FROM (SELECT request_id, unnest(terms) AS t FROM req_terms) GROUP BY request_id, t),
""" + _fold("counts", "request_id").lstrip() + """,
term_ranks AS (
    SELECT request_id, term, n,
           row_number() OVER (PARTITION BY request_id ORDER BY n DESC, term) AS rank
    FROM folded_counts
)
SELECT request_id, term, rank::INT AS rank, n FROM term_ranks WHERE rank <= 800"""

TOPIC_SHARE_MATRIX_SQL = "WITH " + LABELLED + """,
keys AS (
    SELECT DISTINCT list_transform(regexp_extract_all(topic, '[A-Za-z0-9]+'),
                                   lambda t: lower(t)) AS terms
    FROM topic_requests
    WHERE len(coalesce(regexp_extract_all(topic, '[A-Za-z0-9]+'), []::VARCHAR[])) > 0
),
matched AS (
    SELECT array_to_string(k.terms, ' ') AS topic_key, l.category
    FROM keys k JOIN search_terms st ON list_has_all(st.terms, k.terms)
    JOIN labelled l ON l.post_id = st.post_id
),
totals AS (SELECT topic_key, count(*) AS total FROM matched GROUP BY topic_key),
counted AS (SELECT topic_key, category, count(*) AS n FROM matched GROUP BY topic_key, category)
SELECT array_to_string(k.terms, ' ') AS topic_key, c.category,
       coalesce(counted.n, 0)::BIGINT AS n, coalesce(t.total, 0)::BIGINT AS total,
       round(100.0 * coalesce(counted.n, 0) / nullif(coalesce(t.total, 0), 0), 6) AS pct
FROM keys k CROSS JOIN categories c
LEFT JOIN counted ON counted.topic_key = array_to_string(k.terms, ' ')
                 AND counted.category = c.category
LEFT JOIN totals t ON t.topic_key = array_to_string(k.terms, ' ')"""

LEXICON_CELLS = "WITH " + TRAINING_DOCS + "," + scoring("usable", "doc_id", "doc") + """,
categories AS (SELECT * FROM (VALUES ('positive'), ('negative'), ('neutral')) v(category)),
judged AS (
    SELECT u.category AS actual, """ + _category("coalesce(s.polarity, 0.0)") + """ AS predicted
    FROM usable u LEFT JOIN doc_scores s USING (doc_id)
),
actuals AS (SELECT DISTINCT category AS actual FROM usable),
cells AS (
    SELECT a.actual, c.category AS predicted, count(j.actual)::BIGINT AS n
    FROM actuals a CROSS JOIN categories c
    LEFT JOIN judged j ON j.actual = a.actual AND j.predicted = c.category
    GROUP BY a.actual, c.category
)"""

LEXICON_LABEL_CONFUSION_SQL = LEXICON_CELLS + "\nSELECT actual, predicted, n FROM cells"

LEXICON_LABEL_F1_SQL = LEXICON_CELLS + """,
per_class AS (
    SELECT a.actual AS cls,
           (SELECT sum(n) FROM cells WHERE actual = a.actual) AS support,
           (SELECT sum(n) FROM cells WHERE predicted = a.actual) AS pred_n,
           (SELECT sum(n) FROM cells WHERE actual = a.actual AND predicted = a.actual) AS tp
    FROM actuals a
),
scores AS (
    SELECT *, coalesce(tp::DOUBLE / nullif(pred_n, 0), 0.0) AS prec,
              coalesce(tp::DOUBLE / nullif(support, 0), 0.0) AS rec
    FROM per_class
)
SELECT sum(support)::BIGINT AS n, sum(tp)::DOUBLE / nullif(sum(support), 0) AS accuracy,
       sum(support * CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END)
           / nullif(sum(support), 0) AS weighted_f1
FROM scores"""

LEXICON_LABEL_FPR_SQL = LEXICON_CELLS + """
SELECT c.category,
       sum(CASE WHEN x.predicted = c.category AND x.actual <> c.category THEN x.n ELSE 0 END)::BIGINT
           AS fp,
       sum(CASE WHEN x.predicted <> c.category AND x.actual <> c.category THEN x.n ELSE 0 END)::BIGINT
           AS tn,
       sum(CASE WHEN x.predicted = c.category AND x.actual <> c.category THEN x.n ELSE 0 END)::DOUBLE
           / nullif(sum(CASE WHEN x.actual <> c.category THEN x.n ELSE 0 END), 0) AS fpr
FROM categories c CROSS JOIN cells x
GROUP BY c.category"""

def _rate_difference(a: str, n: str, b: str, m: str) -> str:
    def fit(k: str, of: str, rate: str) -> str:
        return (f"({k} * ln(greatest({rate}, 1e-10)) "
                f"+ ({of} - {k}) * ln(greatest(1 - {rate}, 1e-10)))")
    pooled = f"(({a} + {b})::DOUBLE / ({n} + {m}))"
    return (f"2 * ({fit(a, n, f'({a}::DOUBLE / {n})')} + {fit(b, m, f'({b}::DOUBLE / {m})')}"
            f" - {fit(a, n, pooled)} - {fit(b, m, pooled)})")


REVIEW_LEXICON_SQL = "WITH " + TRAINING_DOCS + """,
totals AS (SELECT count(*) FILTER (category = 'positive') AS p,
                  count(*) FILTER (category = 'negative') AS q FROM usable),
doc_words AS (SELECT DISTINCT doc_id, category, unnest(""" + _tokens("clean_text") + """) AS word
              FROM usable),
counted AS (SELECT word, count(*) FILTER (category = 'positive') AS a,
                   count(*) FILTER (category = 'negative') AS b FROM doc_words GROUP BY word),
words AS (SELECT word, polarity, coalesce(a, 0) AS a, coalesce(b, 0) AS b
          FROM counted FULL JOIN (SELECT word, polarity FROM lexicon) USING (word)
          WHERE word NOT IN """ + NEGATORS_SQL + """),
scored AS (SELECT *, CASE WHEN p > 0 AND q > 0 THEN
               round(""" + _rate_difference("a", "p", "b", "q") + """, 6) END AS score
           FROM words, totals)
SELECT word, polarity, a AS n_positive, b AS n_negative, score,
       CASE WHEN score <= 30 OR score IS NULL THEN NULL
            WHEN polarity IS NULL THEN 'add'
            WHEN polarity > 0 AND a * q < b * p OR polarity < 0 AND a * q > b * p THEN 'flip'
       END AS advice
FROM scored"""

EMERGING_PHRASES_SQL = "WITH " + LABELLED + STOP_REMOVED.format(source="labelled").replace(
    "NOT list_contains(" + SPARK_TERMS + ", t)", "true") + """,
weekly AS (SELECT post_id, date_trunc('week', created_at AT TIME ZONE 'UTC')::DATE AS week,
                  clean_text, terms
           FROM noise_removed JOIN (SELECT post_id, clean_text FROM labelled) USING (post_id)),
sizes AS (SELECT week, count(*) AS n FROM weekly GROUP BY week),
phrases AS (
    SELECT post_id, week, clean_text, unnest(list_distinct(list_concat(terms, list_transform(
        list_slice(terms, 1, len(terms) - 1), lambda x, i: x || ' ' || terms[i + 1])))) AS phrase
    FROM weekly),
counted AS (SELECT week, phrase, count(*) AS n_posts, count(DISTINCT clean_text) AS n_texts
            FROM phrases GROUP BY week, phrase),
compared AS (
    SELECT *, (SELECT n FROM sizes s WHERE s.week = c.week) AS n_week,
           (SELECT sum(n) FROM sizes s WHERE s.week < c.week)::BIGINT AS n_earlier,
           coalesce(sum(n_posts) OVER (PARTITION BY phrase ORDER BY week
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS n_before
    FROM counted c),
scored AS (SELECT *, """ + _rate_difference("n_posts", "n_week", "n_before", "n_earlier") + """ AS score
           FROM compared WHERE n_earlier > 0 AND n_posts * n_earlier > n_before * n_week)
SELECT week, phrase, n_posts, n_texts, n_before, score FROM scored WHERE score > 30"""

ORACLES = {
    "review_lexicon": REVIEW_LEXICON_SQL,
    "emerging_phrases": EMERGING_PHRASES_SQL,
    "current_posts": CURRENT_POSTS_SQL,
    "resolve_reposts": RESOLVE_REPOSTS_SQL,
    "clean_post_text": CLEAN_POST_TEXT_SQL,
    "search_posts": SEARCH_POSTS_SQL,
    "latest_posts": LATEST_POSTS_SQL,
    "label_posts": LABEL_POSTS_SQL,
    "label_stage_counts": LABEL_STAGE_COUNTS_SQL,
    "class_shares": CLASS_SHARES_SQL,
    "topic_lexicon_shares": TOPIC_LEXICON_SHARES_SQL,
    "daily_topic_shares": DAILY_TOPIC_SHARES_SQL,
    "quarantine_posts": QUARANTINE_POSTS_SQL,
    "validate_lexicon": VALIDATE_LEXICON_SQL,
    "tokenize_text": TOKENIZE_TEXT_SQL,
    "score_polarity": SCORE_POLARITY_SQL,
    "index_labels": INDEX_LABELS_SQL,
    "lexicon_coverage": LEXICON_COVERAGE_SQL,
    "remove_stop_terms": REMOVE_STOP_TERMS_SQL,
    "remove_noise_terms": REMOVE_NOISE_TERMS_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "class_term_counts": CLASS_TERM_COUNTS_SQL,
    "topic_term_trends": TOPIC_TERM_TRENDS_SQL,
    "fold_plurals": FOLD_PLURALS_SQL,
    "top_terms": TOP_TERMS_SQL,
    "collocations": COLLOCATIONS_SQL,
    "class_collocations": CLASS_COLLOCATIONS_SQL,
    "parse_topic_requests": PARSE_TOPIC_REQUESTS_SQL,
    "request_shares": REQUEST_SHARES_SQL,
    "request_top_terms": REQUEST_TOP_TERMS_SQL,
    "topic_share_matrix": TOPIC_SHARE_MATRIX_SQL,
    "lexicon_label_confusion": LEXICON_LABEL_CONFUSION_SQL,
    "lexicon_label_f1": LEXICON_LABEL_F1_SQL,
    "lexicon_label_fpr": LEXICON_LABEL_FPR_SQL,
}
