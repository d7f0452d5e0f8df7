import math
import re
import textwrap
from collections import Counter
from functools import cache

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_df, generate_clean_text, sample_rows
from tests.support import sort_rows, tuples
from tillhouse.llm.license_notices import NOTICES, ALL_RIGHTS_RESERVED
from tillhouse.llm.licenses import scan_licenses

FILES_SCHEMA = "path string, text string"
LONGEST_NOTICE = dict(sorted(NOTICES, key=lambda notice: len(notice[1])))
MIT, APACHE, GPL = map(LONGEST_NOTICE.get, ("MIT", "Apache-2.0", "GPL-3.0"))


def header(notice, comment_prefix):
    """Build a synthetic source file with a line-wrapped license notice as its header comment."""
    lines = [
        "Copyright (c) 2020 Nobody.",
        "All rights reserved.",
        "",
        *textwrap.wrap(notice, 60),
    ]
    return "\n".join(
        [
            *(f"{comment_prefix} {line}" for line in lines),
            "",
            generate_clean_text(comment_prefix, 3),
        ]
    )


def test_license_is_declared_or_inherited_from_nearest_directory(spark):
    expected = [
        (
            "a/LICENSE",
            f"The MIT License\n\nCopyright Nobody\n\n{textwrap.fill(MIT)}",
            "MIT",
            "a/LICENSE",
        ),
        ("a/src/deep/main.py", generate_clean_text(1), "MIT", "a/LICENSE"),
        ("a/src/deep/main.py", generate_clean_text(1), "MIT", "a/LICENSE"),
        ("a/src/other.py", header(APACHE, "#"), "Apache-2.0", "a/src/other.py"),
        ("/a//empty", None, "MIT", "a/LICENSE"),
        ("a/vendor/COPYING.txt", header(GPL, "//"), "GPL-3.0", "a/vendor/COPYING.txt"),
        ("a/vendor/lib/x.c", "", "GPL-3.0", "a/vendor/COPYING.txt"),
        ("a/vendored/x.c", "", "MIT", "a/LICENSE"),
        ("a/unread/LICENSE", generate_clean_text(2), "MIT", "a/LICENSE"),
        (
            "ab/notes",
            "I lost my driving license at MIT, under a desk, in version 2 of this story.",
            None,
            None,
        ),
        (
            "b/long",
            f"{generate_clean_text(3, 3000)}\nSPDX-License-Identifier: BSD-3-Clause",
            "BSD-3-Clause",
            "b/long",
        ),
        ("c/LICENSE-2", "Released under the ISC License.", "ISC", "c/LICENSE-2"),
        ("c/LICENSE-1", "Released under the MIT License.", "MIT", "c/LICENSE-1"),
        ("c/tied", generate_clean_text(4), "ISC", "c/LICENSE-2"),
        (None, "All rights reserved.", ALL_RIGHTS_RESERVED, None),
        *((None, text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    result_df = scan_licenses(
        make_df(spark, (row[:2] for row in expected), FILES_SCHEMA)
    )
    assert tuples(result_df, "path", "license", "license_path") == sort_rows(
        (path, *rest) for path, _, *rest in expected
    )


def test_license_file_is_classified_by_first_license_regardless_of_formatting(spark):
    def make_license_file(*paragraphs, separator="\n\n"):
        """Build a synthetic license file from standard license wording."""
        return "Copyright (c) 2020 Nobody.\nAll rights reserved.\n\n" + separator.join(
            map(textwrap.fill, paragraphs)
        )

    bsd_clauses = re.split(
        r"(?<=[.:]) ",
        LONGEST_NOTICE["BSD-3-Clause"].replace("the copyright holder", "Nobody Ltd"),
    )
    numbered_clauses = [
        bsd_clauses[0],
        *(f"{i}. {clause}" for i, clause in enumerate(bsd_clauses[1:], start=1)),
    ]
    expected = [
        (make_license_file(*bsd_clauses), "BSD-3-Clause", []),
        (make_license_file(*bsd_clauses[:3]), "BSD-2-Clause", []),
        (make_license_file(*numbered_clauses, separator="\n"), "BSD-3-Clause", []),
        (make_license_file(*numbered_clauses[:3], separator="\n"), "BSD-2-Clause", []),
        (
            make_license_file(*numbered_clauses, GPL, MIT, GPL),
            "BSD-3-Clause",
            ["GPL-3.0", "MIT"],
        ),
        (make_license_file(MIT, *bsd_clauses), "MIT", ["BSD-3-Clause"]),
        (
            make_license_file("See also the GNU Lesser General Public License.", GPL),
            "GPL-3.0",
            [],
        ),
        (
            f"Apache License\nVersion 2.0, January 2004\n\n{generate_clean_text(1, 9)}",
            "Apache-2.0",
            [],
        ),
        (generate_clean_text(2), None, []),
    ]
    files_df = make_df(
        spark,
        ((f"{i}/LICENSE", text) for i, (text, *_) in enumerate(expected)),
        FILES_SCHEMA,
    )
    actual = scan_licenses(files_df).sort("path").collect()
    assert [(row.license, row.other_licenses) for row in actual] == [
        row[1:] for row in expected
    ]


def reference_tf_idf_scores(texts):
    """Return each single-paragraph text's best TF-IDF cosine similarity to a license notice, or None if below 0.7."""

    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    doc_freqs = Counter(term for text in texts for term in set(tokenize(text)))

    def to_unit_vector(text):
        def idf(doc_freq):
            return 1 + math.log((len(texts) + 1) / (doc_freq + 1))

        weights = {
            term: (1 + math.log(count)) * idf(doc_freqs[term])
            for term, count in Counter(tokenize(text)).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    templates = [to_unit_vector(text) for _, text in NOTICES]

    @cache
    def get_best_score(text):
        passages = map(to_unit_vector, {text, *text.split("\n")})
        cosine = max(
            sum(passage[term] * template.get(term, 0) for term in passage)
            for passage in passages
            for template in templates
        )
        return pytest.approx(cosine) if cosine >= 0.7 else None

    return list(map(get_best_score, texts))


def test_scores_match_brute_force_cosine_similarity(spark):
    edited_notices = [
        " ".join([*text.split()[i % 3 :], *["extra"] * (i % 4)])
        for i, (_, text) in enumerate(NOTICES[:-2])
    ]
    texts = [
        *edited_notices,
        *(text for (text,) in sample_rows("documents", "text")[:200]),
    ]
    result_df = scan_licenses(
        make_df(
            spark, ((f"{i:04}", text) for i, text in enumerate(texts)), FILES_SCHEMA
        )
    )
    assert [
        score for _, score in tuples(result_df, "path", "license_score")
    ] == reference_tf_idf_scores(texts)


@pytest.mark.parametrize("copies", [1, 100])
def test_detects_reworded_notice_regardless_of_corpus_size(spark, copies):
    # Synthetic data: the word 'project' appears in many files but in none of the templates.
    texts = ["This project is licensed under the MIT License."]
    texts += [
        "This work is licensed under the MIT License.",
        "This is the project.",
        "The work is under way.",
    ] * 6
    texts *= copies
    result_df = scan_licenses(
        make_df(
            spark, ((f"{i:04}", text) for i, text in enumerate(texts)), FILES_SCHEMA
        )
    )
    rows = tuples(result_df, "path", "license", "license_score")
    assert rows[0][1] == "MIT"
    assert [score for *_, score in rows] == reference_tf_idf_scores(texts)
