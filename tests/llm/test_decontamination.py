"""The benchmark items in these tests are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from caseloom.llm.decontamination import (
    LeakCriteria,
    Item,
    find_leaks,
    flag_contamination,
)
from caseloom.llm.frames import read_table
from caseloom.llm.jobs import contamination_flags
from caseloom.llm.latent_space import (
    N_TERMS,
    Passages,
    count_shared_terms,
    fit_term_vectors,
    compute_singular_vectors,
)
from caseloom.llm.words import hash_words
from tests.llm.support import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows

ITEMS_SCHEMA = "item_id long, text string"
TERM_STRATEGY = st.sampled_from([0, 1, 2, 3, N_TERMS - 1, N_TERMS])


@given(st.lists(st.integers(0, 4), min_size=1), st.lists(st.integers(0, 5)))
def test_common_subsequence_matches_dynamic_programming_reference(
    item_words, doc_words
):
    current_row = [0] * (len(item_words) + 1)
    for doc_word in doc_words:
        previous_row = current_row.copy()
        for i, item_word in enumerate(item_words):
            current_row[i + 1] = (
                previous_row[i] + 1
                if item_word == doc_word
                else max(current_row[i], previous_row[i + 1])
            )
    assert (
        Item(item_words, [], LeakCriteria()).common_subsequence(doc_words)
        == current_row[-1]
    )


@given(st.lists(TERM_STRATEGY, min_size=1), st.lists(TERM_STRATEGY, min_size=1))
def test_shared_term_count_ignores_duplicates_and_padding(left, right):
    assert count_shared_terms(np.array([left]), np.array([right])) == len(
        set(left) & set(right) - {N_TERMS}
    )


def test_randomised_svd_approximates_exact_svd(table):
    texts = [prose(n % 12, 40 + n) for n in range(60)]
    terms = Passages.of(hash_words(pa.array(texts))).terms
    idf = np.append(np.ones(N_TERMS), 0).astype(np.float32)
    matrix = np.array([np.bincount(row, minlength=N_TERMS + 1) for row in terms]) * idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    basis = compute_singular_vectors(
        table("text string, weight double", *((text, 1.0) for text in texts)),
        idf,
        20,
        n_passes=4,
    )
    assert np.allclose(basis.T @ basis, np.eye(20), atol=1e-3)
    assert (
        np.sum((matrix @ basis) ** 2)
        > 0.97 * np.linalg.eigvalsh(matrix @ matrix.T)[-20:].sum()
    )


def test_term_vectors_are_fitted_on_every_document_of_large_corpus(table):
    unique_words = [f"only{n}" for n in range(100)]
    docs = table(
        DOCS_SCHEMA,
        *(
            (doc_id, f"{word} {'filler ' * 20_000}")
            for doc_id, word in enumerate(unique_words)
        ),
    )
    vectors = fit_term_vectors(docs, table(ITEMS_SCHEMA, (1, prose("item", 20))))
    term_ids = hash_words(pa.array(unique_words)).values % N_TERMS
    assert np.linalg.norm(vectors[term_ids], axis=1).all()


def test_retrieval_has_high_recall_against_brute_force_alignment(table):
    rng = random.Random(0)
    items = [prose(("item", n), rng.randint(12, 70)) for n in range(400)]
    leaks = [
        replace_random_words(item, 0, len(item.split()) * (n % 4) // 10)
        for n, item in enumerate(items[:120])
    ]
    texts = [
        f"{prose(n, rng.randint(0, 60))} {leak} {prose(-n - 1, 30)}"
        for n, leak in enumerate(leaks)
    ]
    texts += [prose(("clean", n), 200) for n in range(120)]
    matchers = [Item(item.split(), [], LeakCriteria()) for item in items]
    tokenized_docs = [text.split() for text in texts]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(tokenized_docs)
        for item_id, matcher in enumerate(matchers)
        if matcher.leak_in(words)
    }
    assert expected == {(n, n) for n in range(120)}
    matches = find_leaks(
        table(DOCS_SCHEMA, *enumerate(texts)),
        table(ITEMS_SCHEMA, *enumerate(items)),
        block_bytes=80_000,
    )
    actual = set(rows(matches, "doc_id", "item_id"))
    assert actual <= expected and len(actual) >= 0.97 * len(expected)


def test_detects_short_items_and_excerpts_embedded_in_text(table):
    rng = random.Random(0)
    items = [prose(("item", n), 8 + n % 8 if n % 2 else 60) for n in range(400)]
    excerpts = [
        item.split()[0 if n % 2 else rng.randrange(47) :][:13]
        for n, item in enumerate(items)
    ]
    texts = [
        f"{prose(n, 32 + n % 17)} {' '.join(excerpt)} {prose(-n - 1, 200)}"
        for n, excerpt in enumerate(excerpts)
    ]
    matches = find_leaks(
        table(DOCS_SCHEMA, *enumerate(texts)), table(ITEMS_SCHEMA, *enumerate(items))
    )
    actual = set(rows(matches, "doc_id", "item_id"))
    assert all(doc_id == item_id for doc_id, item_id in actual) and len(
        actual
    ) >= 0.99 * len(items)


def test_detects_all_verbatim_excerpts_in_large_benchmark(table):
    items = [prose(("item", n), 8 + n % 5 if n % 2 else 60) for n in range(4000)]
    excerpts = [
        item.split()[0 if n % 2 else n % 47 :][:13]
        for n, item in enumerate(items[:600])
    ]
    texts = [
        f"{prose(n, 32 + n % 17)} {' '.join(excerpt)} {prose(-n - 1, 40)}"
        for n, excerpt in enumerate(excerpts)
    ]
    matches = find_leaks(
        table(DOCS_SCHEMA, *enumerate(texts)), table(ITEMS_SCHEMA, *enumerate(items))
    )
    assert set(rows(matches, "doc_id", "item_id")) == {(n, n) for n in range(600)}


def test_lookups_match_brute_force_alignment_regardless_of_cosine_similarity(table):
    rng = random.Random(0)
    items = [
        (n, prose(("item", n), rng.randint(8, 63)), prose(("answer", n), n % 3 * 3))
        for n in range(200)
    ]
    leaks = [
        f"{replace_random_words(text, n, len(text.split()) * (n % 7) // 10)} {answer}"
        for n, text, answer in items
    ]
    texts = [
        f"{prose(n, n % 20)} {leak} {prose(-n - 1, n % 11)}"
        for n, leak in enumerate(leaks)
    ]
    matchers = [
        Item(text.split(), answer.split(), LeakCriteria()) for _, text, answer in items
    ]
    tokenized_docs = [text.split() for text in texts]
    expected = {
        (doc_id, item_id)
        for doc_id, words in enumerate(tokenized_docs)
        for item_id, matcher in enumerate(matchers)
        if matcher.leak_in(words)
    }
    matches = find_leaks(
        table(DOCS_SCHEMA, *enumerate(texts)),
        table(f"{ITEMS_SCHEMA}, answer string", *items),
        LeakCriteria(min_cosine=2),
    )
    assert set(rows(matches, "doc_id", "item_id")) == expected and len(expected) > 120


def test_detects_items_without_spaces(table):
    def generate_cjk_text(seed, length):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x5600), k=length))
        )

    item = generate_cjk_text(0, 40)
    excerpts = [
        item,
        f"{item[:10]}，{generate_cjk_text(1, 3)}{item[12:22]}的{item[24:35]}",
        item[:6],
        "",
    ]
    texts = [
        f"{generate_cjk_text(10 + n, 300)}{excerpt}{generate_cjk_text(20 + n, 300)}"
        for n, excerpt in enumerate(excerpts)
    ]
    assert set(
        rows(
            find_leaks(
                table(DOCS_SCHEMA, *enumerate(texts)), table(ITEMS_SCHEMA, (1, item))
            ),
            "doc_id",
        )
    ) == {(0,), (1,)}


def test_matches_short_questions_with_answers_and_warns_about_skipped_items(table):
    question = "Why is the sky so very blue?"
    answer = prose("answer", 30)
    items = [
        (1, question, answer),
        (2, "Which element follows praseodymium?", "Neodymium"),
        (3, "Why?", "No"),
    ]
    excerpts = [
        f"{question} Answer: {answer}",
        "WHICH element follows\npraseodymium",
        question,
        "Why? No",
    ]
    docs = table(
        DOCS_SCHEMA,
        *(
            (n, f"{prose(n)} {excerpt} {prose(-n - 1)}")
            for n, excerpt in enumerate(excerpts)
        ),
    )
    with pytest.warns(UserWarning, match="Skipped 1 of 3 benchmark items"):
        matches = find_leaks(docs, table(f"{ITEMS_SCHEMA}, answer string", *items))
    assert rows(matches, "doc_id", "item_id", "overlap", "answer_found") == [
        (0, 1, 1.0, True),
        (1, 2, 1.0, False),
    ]


def test_detects_items_with_few_spaces_inside_longer_words(table):
    item = "แม่น้ำสายใดยาวที่สุดในประเทศไทย และไหลผ่านจังหวัดใดบ้าง"
    docs = table(
        DOCS_SCHEMA,
        (10, f"คำถามคือ{item}ครับ"),
        (11, item[:-4]),
        (12, item[-4:]),
        (13, item),
        (14, None),
    )
    assert rows(
        find_leaks(docs, table(ITEMS_SCHEMA, (1, item))), "doc_id", "item_id"
    ) == [(10, 1), (13, 1)]


def test_flags_answer_and_ngram_matches_and_handles_edge_case_rows(table):
    question = prose("question", 20).split()
    essay = prose("essay", 200).split()
    partial_question = " ".join(
        word if i % 4 < 2 else "other" for i, word in enumerate(question)
    )
    items = [
        (1, " ".join(question), "Forty two"),
        (2, " ".join(essay), None),
        (3, None, None),
        (4, "ba de", None),
    ]
    contaminated_rows = [
        (10, f"{partial_question}: forty-two!"),
        (11, f"{prose(1)} {' '.join(essay[90:110])} {prose(2)}"),
        (12, f"{LONG_TEXT} “{', '.join(question).upper()}”"),
    ]
    clean_rows = [
        *EDGE_CASE_ROWS,
        (13, f"{partial_question}: seven."),
        (14, f"{prose(3)} {' '.join(essay[90:97])} forty two"),
    ]
    docs = with_conflicting_columns(
        table(DOCS_SCHEMA, *contaminated_rows, contaminated_rows[0], *clean_rows),
        "item_id",
        "text_hash",
        "weight",
    )
    flagged_df = flag_contamination(
        docs,
        find_leaks(docs, table(f"{ITEMS_SCHEMA}, answer string", *items, items[0])),
    )
    assert flagged_df.count() == docs.count()
    assert_rows_equal(
        flagged_df.filter("contaminated").select(
            "doc_id", "item_id", "n_items", "answer_found", "text_hash"
        ),
        [
            *[(10, 1, 1, True, "mine")] * 2,
            (11, 2, 1, False, "mine"),
            (12, 1, 1, False, "mine"),
        ],
    )


def test_handles_empty_tables(table):
    docs = table(DOCS_SCHEMA, *EDGE_CASE_ROWS)
    assert flag_contamination(docs, find_leaks(docs, table(ITEMS_SCHEMA))).filter(
        "NOT contaminated"
    ).count() == len(EDGE_CASE_ROWS)
    assert (
        find_leaks(table(DOCS_SCHEMA), table(ITEMS_SCHEMA, (1, prose(1, 9)))).count()
        == 0
    )


def test_flags_sample_documents_with_benchmark_ngram_overlap(spark, sample_folder):
    def extract_ngrams(text, n):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(n))))

    def find_overlapping_docs(n):
        benchmark_ngrams = set().union(
            *(extract_ngrams(text, n) for (text,) in rows(benchmark, "text"))
        )
        return {
            (doc_id,)
            for doc_id, text in rows(docs, "doc_id", "text")
            if extract_ngrams(text, n) & benchmark_ngrams
        }

    docs, benchmark = (
        read_table(spark, sample_folder, name) for name in ("documents", "benchmark")
    )
    flagged_ids = set(
        rows(contamination_flags(spark, sample_folder).filter("contaminated"), "doc_id")
    )
    assert set() < find_overlapping_docs(13) <= flagged_ids <= find_overlapping_docs(6)
