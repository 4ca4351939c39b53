"""Brute-force reference implementations of the text search, graph and vector similarity jobs."""

import math
import re
from collections import Counter, defaultdict

from tests.support.shops import read_table


def words_of(text):
    """Split text into lowercase alphanumeric tokens."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def edit_distance(first, second):
    """Return the Levenshtein distance: the minimum number of insertions, deletions and substitutions."""
    prev_row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        row = [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def _build_vocabulary(shop):
    return Counter(
        term
        for row in read_table(shop, "products")
        for term in set(words_of(row["product_name"]))
    )


def _read_search_queries(shop):
    return [
        words
        for row in read_table(shop, "web_events")
        if (words := words_of(row["search_text"]))
    ]


def search_fuzzy(shop):
    vocabulary = _build_vocabulary(shop)
    for word in {word for words in _read_search_queries(shop) for word in words}:
        max_edits = (len(word) > 2) + (len(word) > 5)
        for term, product_count in vocabulary.items():
            if (
                abs(len(word) - len(term)) <= max_edits
                and (edits := edit_distance(word, term)) <= max_edits
            ):
                yield word, term, edits, product_count


def compute_bm25_scores(documents, terms):
    """Return BM25 scores by document ID, given each document as a list of terms."""
    documents = {doc_id: words for doc_id, words in documents.items() if words}
    scores = Counter()
    for term in terms:
        matching_docs = {
            doc_id: words for doc_id, words in documents.items() if term in words
        }
        idf = math.log(
            1 + (len(documents) - len(matching_docs) + 0.5) / (len(matching_docs) + 0.5)
        )
        mean_length = sum(map(len, documents.values())) / len(documents)
        for doc_id, words in matching_docs.items():
            tf = words.count(term)
            scores[doc_id] += (
                idf * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean_length))
            )
    return scores


def search_typo_tolerant(shop):
    terms = {
        term
        for term in _build_vocabulary(shop)
        for word in ("wireles", "keybord")
        if edit_distance(word, term) <= 2
    }
    names = {
        row["product_id"]: words_of(row["product_name"])
        for row in read_table(shop, "products")
    }
    return compute_bm25_scores(names, terms).items()


def search_suggest(shop):
    vocabulary = _build_vocabulary(shop)
    for prefix in {words[-1] for words in _read_search_queries(shop)}:
        kind = "completion"
        terms = [term for term in vocabulary if term.startswith(prefix)]
        if not terms:
            kind = "correction"
            terms = [term for term in vocabulary if edit_distance(prefix, term) <= 2]
        for rank, term in enumerate(
            sorted(terms, key=lambda term: (-vocabulary[term], term))[:5], 1
        ):
            yield prefix, rank, term, kind, vocabulary[term]


def graph_components(shop):
    components = {
        row["user_id"]: {row["user_id"]} for row in read_table(shop, "user_profiles")
    }
    for edge in read_table(shop, "graph_edges"):
        if edge["rel_type"] == "KNOWS":
            small, large = sorted(
                (
                    components.setdefault(edge[c], {edge[c]})
                    for c in ("src_id", "dst_id")
                ),
                key=len,
            )
            if small is not large:
                large |= small
                components.update(dict.fromkeys(small, large))
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def _cosine_similarity(first, second):
    if not first or not second or len(first) != len(second):
        return 0.0
    if not all(value is not None and math.isfinite(value) for value in first + second):
        return 0.0
    norm_product = math.hypot(*first) * math.hypot(*second)
    return (
        math.fsum(a * b for a, b in zip(first, second, strict=True)) / norm_product
        if norm_product
        else 0.0
    )


def embedding_intent_match(shop):
    rows = sorted(read_table(shop, "embeddings"), key=lambda row: row["vec_id"])
    by_label = defaultdict(list)
    for row in rows:
        by_label[row["label"]].append(row["embedding"])
    templates = [
        (label, vector)
        for label, vectors in by_label.items()
        if label is not None
        for vector in vectors[:3]
    ]
    for row in rows:
        scores = [
            (_cosine_similarity(row["embedding"], vector), label)
            for label, vector in templates
        ]
        score, label = max(
            (pair for pair in scores if pair[0] > 0),
            key=lambda p: (p[0], -p[1]),
            default=(0.0, None),
        )
        yield row["vec_id"], label, score, str(label) if score >= 0.78 else "generic"


def find_phrase_hits(texts, phrases):
    """Search (doc_id, text) pairs and yield (phrase, doc_id, match count, first position, snippet).

    The snippet is the window of up to 20 words with the most matches, highlighted with <em> tags.
    """
    for doc_id, text in texts:
        words = list(re.finditer(r"[^\W_]+", text or ""))
        terms = [word[0].lower() for word in words]
        for phrase in phrases:
            phrase_terms = [word.lower() for word in re.findall(r"[^\W_]+", phrase)]
            if starts := [
                i
                for i in range(len(terms))
                if terms[i : i + len(phrase_terms)] == phrase_terms
            ]:
                window_hits = {
                    i: [j for j in starts if i <= j <= i + 20 - len(phrase_terms)]
                    for i in starts
                }
                best_start = max(
                    starts,
                    key=lambda start, window_hits=window_hits: len(window_hits[start]),
                )
                highlights = {
                    start + i
                    for start in window_hits[best_start]
                    for i in range(len(phrase_terms))
                }
                snippet, offset = "", words[best_start].start()
                for position, word in enumerate(
                    words[best_start : best_start + 20], best_start
                ):
                    snippet += text[offset : word.start()] + (
                        f"<em>{word[0]}</em>" if position in highlights else word[0]
                    )
                    offset = word.end()
                yield phrase, doc_id, len(starts), starts[0] + 1, snippet


def search_phrase_snippets(shop):
    texts = ((row["doc_id"], row["text"]) for row in read_table(shop, "documents"))
    return find_phrase_hits(
        texts, ["of the", "it is", "the the", "and in the", "de la", "für der"]
    )


def search_phrase_updates(shop):
    names = {
        row["product_id"]: row["product_name"] for row in read_table(shop, "products")
    }
    for write in sorted(read_table(shop, "product_writes"), key=lambda row: row["seq"]):
        if write["op"] in ("insert", "replace", "delete"):
            names[write["product_id"]] = (
                None if write["op"] == "delete" else write["product_name"]
            )
    queries = (
        re.findall(r"[^\W_]+", row["search_text"] or "")
        for row in read_table(shop, "web_events")
    )
    phrases = sorted(
        {" ".join(words) for words in queries if len(words) > 1}, reverse=True
    )
    return find_phrase_hits(
        names.items(), {phrase.lower(): phrase for phrase in phrases}.values()
    )


def rank_search_hits(texts, queries, size=10):
    """Rank (doc_id, text) pairs and yield (query, rank, doc_id, BM25 score, top-scoring phrase, its snippet)."""
    texts = {doc_id: text for doc_id, text in texts if words_of(text)}
    terms = {
        doc_id: [word.lower() for word in re.findall(r"[^\W_]+", text)]
        for doc_id, text in texts.items()
    }
    mean_length = sum(map(len, terms.values())) / max(len(terms), 1)

    def score_phrase(phrase):
        phrase_terms = phrase.lower().split()
        ngrams = (
            (key, words[i : i + len(phrase_terms)])
            for key, words in terms.items()
            for i in range(len(words))
        )
        freqs = Counter(key for key, ngram in ngrams if ngram == phrase_terms)
        idf = math.log(1 + (len(terms) - len(freqs) + 0.5) / (len(freqs) + 0.5))
        return {
            key: idf * 2.2 * tf / (tf + 0.3 + 0.9 * len(terms[key]) / mean_length)
            for key, tf in freqs.items()
        }

    for query, (required, optional, excluded) in queries.items():
        phrase_scores = {
            phrase: score_phrase(phrase) for phrase in [*required, *optional]
        }
        hits = (
            set()
            .union(*phrase_scores.values())
            .intersection(*map(phrase_scores.get, required))
            .difference(*map(score_phrase, excluded))
        )
        totals = {
            key: sum(scores.get(key, 0) for scores in phrase_scores.values())
            for key in hits
        }
        for rank, key in enumerate(
            sorted(hits, key=lambda key: (-round(totals[key], 6), key))[:size], 1
        ):
            _, top_phrase = min(
                (-round(scores[key], 6), phrase)
                for phrase, scores in phrase_scores.items()
                if key in scores
            )
            [(*_, snippet)] = find_phrase_hits([(key, texts[key])], [top_phrase])
            yield query, rank, key, totals[key], top_phrase, snippet


def search_quoted_ranked(shop):
    queries = {
        '"of the" with -this': (["of the"], ["with"], ["this"]),
        '"it is" "in the"': (["it is", "in the"], [], []),
        'that was -"to the"': ([], ["that", "was"], ["to the"]),
        '"de la" que': (["de la"], ["que"], []),
        "für der und -die": ([], ["für", "der", "und"], ["die"]),
    }
    return rank_search_hits(
        ((row["doc_id"], row["text"]) for row in read_table(shop, "documents")), queries
    )
