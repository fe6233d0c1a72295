"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic."""

import random
import re

import pytest

from sitegauge.llm import queries
from sitegauge.llm.lexicon_matching import LexiconMatcher, fold
from sitegauge.llm.toxicity import STARTER_LEXICON, Lexicon, fit_lexicon, score_toxicity
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_by_id,
    make_documents_df,
    read_table_rows,
)
from tests.support import make_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
MATCHER = LexiconMatcher(
    ["idiot", "loser", "trash", "ass", "schön", "dumb*", "dumb luck", "*笨蛋*"],
    exceptions=["trash can", "idiot proof*"],
)


@pytest.mark.parametrize(
    "text, hits",
    [
        ("You IDIOT, idiot!", ["idiot", "idiot"]),
        ("1d10t 1os3r tr4$h", ["idiot", "loser", "trash"]),
        ("id!ot tr@sh a$$ trash$$$", ["idiot", "trash", "ass", "trash"]),
        ("іdіоt ｉｄｉｏｔ", ["idiot", "idiot"]),
        ("id\u200bi\u00adot ídíót i\u0336diot", ["idiot", "idiot", "idiot"]),
        ("class passes 455 idiotic ldlot", []),
        ("schon SCHÖN", ["schön"]),
        ("dumbest dumb  luck", ["dumb*", "dumb luck"]),
        ("你是笨蛋吗", ["*笨蛋*"]),
        ("an idiot-proofed tr4sh can, you trash", ["trash"]),
        ("you idiot!Go away", ["idiot"]),
        (
            "loser!loser!loser idiot|trash",
            ["loser", "loser", "loser", "idiot", "trash"],
        ),
        ("@ss id!ot!|oser a$$$", ["ass", "idiot", "loser"]),
        (
            "trash. Can it! trash! can trash?can trash | c@n",
            ["trash", "trash", "trash"],
        ),
    ],
)
def test_matches_obfuscated_terms_and_skips_exceptions(text, hits):
    assert MATCHER.find(fold(text)) == hits


def test_matcher_agrees_with_regex_reference_on_random_texts():
    entries = ["ass", "sail", "lit*", "*tol", "so ill"]
    exceptions = ["ass list", "it sail*"]
    char_classes = {
        "a": "[a4@]",
        "i": "[i1!|]",
        "l": "[l1!|]",
        "o": "[o0]",
        "s": "[s5$]",
        "t": "[t7]",
    }

    def compile_pattern(phrase):
        words = [
            f"(?=.{{0,{len(word) - 1}}}[a-z]){''.join(map(char_classes.get, word))}(?<!!)"
            for word in phrase.strip("*").split()
        ]
        boundaries = [
            "" if char == "*" else "[ .@!|$]" for char in (phrase[0], phrase[-1])
        ]
        return re.compile(
            f"(?=({boundaries[0]}{'[ @|$]+'.join(words)}{boundaries[1]}))"
        )

    def reference_find(normalized):
        matches = [
            (*match.span(1), phrase in entries and phrase or "")
            for phrase in entries + exceptions
            for match in compile_pattern(phrase).finditer(normalized)
        ]
        matches.sort(key=lambda hit: (hit[0], -hit[1], hit[2]))
        outermost = [
            hit
            for n, hit in enumerate(matches)
            if all(hit[1] > prev[1] for prev in matches[:n])
        ]
        return [entry for *_, entry in outermost if entry]

    def obfuscate(word):
        return "".join(
            rng.choice(letter * 3 + char_classes[letter][1:-1]) for letter in word
        )

    rng = random.Random(3)
    matcher = LexiconMatcher(entries, exceptions)
    n_hits = 0
    words = "ass sail lit tol so ill list it a".split()
    separators = ["", " ", " ", " ", *".,!|@$", "| "]
    for _ in range(3000):
        sampled_words = rng.choices(words, k=9)
        normalized = fold(
            "".join(obfuscate(word) + rng.choice(separators) for word in sampled_words)
        )
        assert matcher.find(normalized) == reference_find(normalized), normalized
        n_hits += len(reference_find(normalized))
    assert n_hits > 5000


def test_learns_thousands_of_abusive_words_despite_shared_phrase(spark, monkeypatch):
    rng = random.Random(4)
    words = sorted(
        {"".join(rng.choices("bcdfghkmnpqrvwxz", k=10)) for _ in range(5400)}
    )
    rng.shuffle(words)
    abusive, filler = words[:5000], words[5000:]
    phrase = " ".join(filler[:30])
    toxic = [abusive[start::step] for step in (199, 200, 201) for start in range(step)]
    clean = [rng.choices(filler, k=60) for _ in range(3000)]
    docs = make_documents_df(
        spark, [" ".join([phrase, *doc_words]) for doc_words in toxic + clean]
    )
    labels = make_df(
        spark, LABELS_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    assert len(fit_lexicon(docs, labels).matcher.find(fold(" ".join(words)))) == 5000
    monkeypatch.setattr("sitegauge.llm.toxicity.MAX_LEXICON_BYTES", 40_000)
    with pytest.raises(ValueError, match="too many"):
        fit_lexicon(docs, labels)


def test_density_is_total_weight_over_padded_word_count(spark):
    lexicon = Lexicon({"rude": 0.3, "vile": 1.0}, borderline=0.002)
    texts = ["rude vile vile" + " so" * 97, "vile" + " so" * 1699, f"{LONG_TEXT} vile"]
    short, long, huge = (
        score_toxicity(make_documents_df(spark, texts), lexicon)
        .orderBy("doc_id")
        .collect()
    )
    assert short.density == pytest.approx(2.3 / 400) and short.is_toxic
    assert long.density == pytest.approx(1 / 2000) and not long.is_toxic
    assert long.score == pytest.approx(3 / (3 + 7 * 16))
    assert short.terms == ["rude", "vile"] and huge.terms == ["vile"]


def test_learns_words_and_stems_but_not_words_from_duplicated_text(spark):
    rng = random.Random(1)
    filler = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]

    def make_text(*extra_words):
        return " ".join([*rng.choices(filler, k=40), *extra_words])

    toxic = [
        make_text("zorp", f"quib{suffix}", "quibx")
        for suffix in sorted(set(filler))[::7]
    ]
    toxic += [make_text("zorp", "zorp", "harbour")] * 30
    clean = [make_text("jerk") for _ in range(300)]
    labels = make_df(
        spark, LABELS_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    lexicon = fit_lexicon(make_documents_df(spark, toxic + clean), labels)
    assert lexicon.weights.keys() - STARTER_LEXICON.weights.keys() == {
        "zorp",
        "quib*",
        "quibx",
    }
    assert "jerk" not in lexicon.weights
    unseen_df = make_documents_df(
        spark, [make_text("z0rp", "quibnew"), make_text("harbour", "jerk")]
    )
    assert collect_by_id(score_toxicity(unseen_df, lexicon), "is_toxic") == {
        0: True,
        1: False,
    }


def test_benign_word_is_not_flagged_and_does_not_suppress_its_stem(spark):
    rng = random.Random(2)
    filler = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]

    def make_text(*extra_words):
        return " ".join([*rng.choices(filler, k=40), *extra_words])

    toxic = [
        make_text(f"quib{suffix}", f"zorp{suffix}", "zorp")
        for suffix in sorted(set(filler))[::7]
    ]
    clean = [make_text("quib") for _ in range(300)]
    labels = make_df(
        spark, LABELS_SCHEMA, enumerate([1] * len(toxic) + [0] * len(clean))
    )
    lexicon = fit_lexicon(make_documents_df(spark, toxic + clean), labels)
    unseen_df = make_documents_df(
        spark, [make_text("quibnew"), make_text("quib", "quib"), make_text("zorp")]
    )
    assert collect_by_id(score_toxicity(unseen_df, lexicon), "terms") == {
        0: ["quib*"],
        1: [],
        2: ["zorp"],
    }


def test_precision_and_recall_on_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_data, "labels")
    }
    rows = queries.document_toxicity(spark, medium_data).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    outcomes = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 4 * outcomes.count(
        (1, 0)
    ) and true_positives > 9 * outcomes.count((0, 1))


def test_edge_case_rows_and_empty_inputs(spark, odd_documents):
    labels = make_df(
        spark, LABELS_SCHEMA, [(1, 1), (5, 0), (5, 0), (6, None), (None, 1)]
    )
    assert fit_lexicon(odd_documents, labels) == STARTER_LEXICON
    assert fit_lexicon(odd_documents.limit(0), labels.limit(0)) == STARTER_LEXICON
    for lexicon in (STARTER_LEXICON, Lexicon({})):
        rows = score_toxicity(odd_documents, lexicon).drop("text").collect()
        actual = [(row.score, row.is_toxic, row["with.dot"]) for row in rows]
        assert actual == [(0.0, False, "extra")] * len(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(odd_documents.limit(0)).count() == 0
