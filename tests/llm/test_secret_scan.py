# All credentials in this file are fake test data.

from itertools import product

import pytest

from cartilha.llm import secret_scan
from cartilha.llm.secret_scan import (
    find_secrets,
    score_name_sensitivity,
    redact_secrets,
    find_secrets_in_text,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
)
from tests.support import collect_rows, table


def found(text: str) -> list[tuple[str, str]]:
    return [
        (secret.kind, text[secret.start : secret.end])
        for secret in find_secrets_in_text(text)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("API_KEY: ghijklmnopqr and more", [("assign", "ghijklmnopqr")]),
        ("apikey: ghijklmnopq and more", []),
        ("to\N{KELVIN SIGN}en: ghijklmnopqr and more", []),
        ("AKIA0123456789ABCD AKIA0123456789ABC", [("access", "AKIA0123456789ABCD")]),
        ("x0123456789abcdefx 0123456789abcde", [("hex", "0123456789abcdef")]),
        (
            "token='0123456789abcdef'",
            [("assign", "0123456789abcdef"), ("hex", "0123456789abcdef")],
        ),
        ("token=secret = ghijklmnopqr and more", []),
    ],
)
def test_patterns_match_leftmost_and_drop_short_matches(text, expected):
    assert found(text) == expected


@pytest.mark.parametrize(
    "template",
    [
        'db_password = "{}"',
        "dbPassword: str = r'{}'",
        'pwd := "{}"',
        '{{"clientSecret": "{}", "user": "ann"}}',
        "'passphrase' => '{}',",
        'os.environ["SIGNING_KEY"] = "{}"',
        "const authToken = `{}`;",
        "export DB_PASS={}\n",
        "login --password={} --verbose",
        "database:\n  password: {}  # rotate\n",
        "<password>{}</password>",
        '<user name="ann" password="{}"/>',
        'url = "Server=db;Pwd={};Port=1"',
    ],
)
def test_detects_literals_assigned_to_sensitive_names_across_syntaxes(template):
    assert found(template.format("Xk9!mQ2#vL")) == [("literal", "Xk9!mQ2#vL")]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('a = "Xk9!mQ2#vL"\nb = a\npwd = b\n', [("propagated", "Xk9!mQ2#vL")]),
        (
            'a = "Xk9!m"\npwd = a + "Q2#vL"',
            [("propagated", "Xk9!m"), ("literal", "Q2#vL")],
        ),
        ('A=Xk9!mQ2vL\nPWD="${A}"', [("propagated", "Xk9!mQ2vL")]),
        ('a = "Xk9!mQ2#vL"\npwd = f"{a}"', [("propagated", "Xk9!mQ2#vL")]),
        ('a = "old!Value1"\na = "new!Value2"\npwd = a', [("propagated", "new!Value2")]),
        ('a = "Xk9!mQ2#vL"\na = ask()\npwd = a', []),
        ('pwd = a\na = "Xk9!mQ2#vL"', []),
    ],
)
def test_constants_propagate_to_sensitive_names(text, expected):
    assert found(text) == expected
    assert {secret.target.lower() for secret in find_secrets_in_text(text)} <= {"pwd"}


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "Xk9!mQ2#vL"',
        'password_file = "/run/keys/db1"',
        'pwd = os.getenv("DB_PWD_1")',
        'pwd = "${DB_PWD}"',
        'pwd = "changeme"',
        "pwd = user_input\n",
        'if pwd == "Xk9!mQ2#vL":',
        "The secret: nobody knows it.",
    ],
)
def test_harmless_assignments_are_not_flagged(text):
    assert found(text) == []


@pytest.mark.parametrize("after", [0, 100])
def test_detects_key_material_anywhere_in_long_value(after):
    value = "plain words " * 100 + "Xk9!mQ2#vL" + " more words" * after
    for text in (f'authorization = "{value}"', f'a = "{value}"\nauthorization = a + a'):
        assert [
            (text[s.start : s.end], s.score) for s in find_secrets_in_text(text)
        ] == [(value, 0.9)]


def test_value_summary_preserves_plausibility_score():
    prefixes = ["", "your_", "<", "{", "%(", "$"]
    runs = ["", "a" * 150, "abcd" * 40, "1234" * 40]
    for pieces in product(prefixes, runs, "a\n7 é#)", runs, ["", ">", "}", ")s", "z"]):
        full_value, summary = "".join(pieces), ""
        for piece in pieces:
            summary = secret_scan._summarize_value(summary + piece)
        assert len(summary) < 100
        assert (
            len(
                {
                    secret_scan._score_value_plausibility(v, True)
                    for v in (full_value, summary)
                }
            )
            == 1
        )


def test_name_sensitivity_matches_whole_words():
    assert (
        score_name_sensitivity("AWSAccessKey")
        == score_name_sensitivity("x-api-key")
        == 1
    )
    assert score_name_sensitivity("tokenizer") == score_name_sensitivity("monkey") == 0


@pytest.mark.parametrize("piece", ["a=", 'a="', "a = a + a + 'x'\n", "<a>", "a:", "x"])
def test_adversarial_input_is_scanned_in_linear_time(piece):
    assert found(piece * 30_000) == []


def test_spans_use_code_point_offsets_at_end_of_long_text(spark):
    text = "\N{GRINNING FACE} " * 200_000 + "0123456789abcdef"
    ((secrets,),) = collect_rows(
        find_secrets(create_documents_df(spark, [text])), "secrets"
    )
    assert [(s["kind"], s["start"], s["end"]) for s in secrets] == [
        ("hex", 400_000, 400_016)
    ]


def test_redaction_merges_overlaps_and_removes_all_secrets(spark):
    texts = [
        'token = "0123456789abcdefXYZ" ok\nb = "Xk9!mQ2#vL"; pwd = b',
        "plain",
        None,
    ]
    redacted_df = redact_secrets(create_documents_df(spark, texts))
    expected = 'token = "[REDACTED]" ok\nb = "[REDACTED]"; pwd = b'
    assert collect_rows(redacted_df.orderBy("doc_id")) == [
        (0, expected),
        (1, "plain"),
        (2, None),
    ]
    assert found(expected) == []


def test_handles_edge_case_rows_and_empty_input(spark):
    scanned_df = find_secrets(
        create_edge_case_documents(spark, "secrets", "kind", "________")
    )
    assert collect_rows(scanned_df, "secrets", "kind") == [([], "clash")] * len(
        EDGE_CASE_ROWS
    )
    assert find_secrets(table(spark, DOCS_SCHEMA)).collect() == []
