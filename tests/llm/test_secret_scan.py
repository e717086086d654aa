"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import re

import pytest

from lapsewatch.llm.assignments import find_sensitive_literals
from lapsewatch.llm.queries import read_corpus_table, secret_findings
from lapsewatch.llm.secret_scan import MIN_SCORE, find_secrets, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
TEXTS = [
    f'😀é ToKeN = "{"0a" * 12}" and {"b" * 23} and AKIA{"Q" * 16} but not AKIA{"Q" * 15}',
    "secret=token: abcdefgh password=short apikey':'long-enough' toKen=abcdefgh",
    f"{random_text(1, 100_000)} passwd:at-the-end",
    'head = "no!t a"\nlogin(password=head + "#real one")',
    *EDGE_CASE_TEXTS,
]


def scan_with_regex(doc_id, text):
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rule_index for span in spans) for rule_index in range(len(RULES))
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def literals(text):
    return sorted(
        text[start:end]
        for start, end, score, _ in find_sensitive_literals(text)
        if score >= MIN_SCORE
    )


def test_sample_and_edge_case_rows_match_reference_regex(spark, sample_dir, tmp_path):
    edge_case_dir = write_corpus(
        spark, tmp_path, documents=[*enumerate(TEXTS), (0, TEXTS[0]), (None, TEXTS[1])]
    )
    for data_dir in (sample_dir, edge_case_dir):
        docs = read_corpus_table(spark, data_dir, "documents").collect()
        expected = [scan_with_regex(row.doc_id, row.text) for row in docs]
        assert any(row[1] for row in expected)
        assert_same_rows(secret_findings(spark, data_dir).drop("spans"), expected)


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    spans_by_text = {
        f'😀é Token = "{"0a" * 12}"': "assign:3:36,hex:12:36",
        f"{'b' * 23}apikey:AKIA{'Q' * 16}, then": "hex:0:24,assign:23:50,access:30:50",
        'pwd = "token=abcdefgh !"': "assign:7:21,literal:7:23",
    }
    findings_df = secret_findings(
        spark, write_corpus(spark, tmp_path, documents=[*enumerate(spans_by_text)])
    ).orderBy("doc_id")
    for row, spans in zip(findings_df.collect(), spans_by_text.values(), strict=True):
        assert row.spans == spans
        assert (
            row.base_sha256
            == hashlib.sha256(spans.partition(",literal")[0].encode()).hexdigest()
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        ('db_password = "blue horse #7"', ["blue horse #7"]),
        ("const apiKey: string = `k!9$x7 q2`;", ["k!9$x7 q2"]),
        ('{"user": "somebody", "clientSecret": "x\\"y!z 123"}', ['x\\"y!z 123']),
        ("config['auth.token'] => 'w0rd up!'", ["w0rd up!"]),
        ("db:\n  pwd: n0t!real9  # rotated\n  host: example.org", ["n0t!real9"]),
        ("export PRIVATE_KEY=k3y!k4y#9", ["k3y!k4y#9"]),
        (
            '<Password>b1ue!horse</Password><add key="ApiKey" value="g0!ld fish"/>',
            ["b1ue!horse", "g0!ld fish"],
        ),
        ('dsn = "Server=db;Pwd=n0t!real9;Port=1"', ["n0t!real9"]),
        ("link: https://example.org/in?pwd=n0t!real9&page=2", ["n0t!real9"]),
        ("note: 'tis odd\npassword = 'b1ue!horse'", ["b1ue!horse"]),
        ('passphrase = """two\nlines!"""', ["two\nlines!"]),
        (
            'a = "b1ue"\nb = a\nc := b + "!hor" "se"\nself.password = c',
            ["!hor", "b1ue", "se"],
        ),
        ('PART=n0t!real\nSECRET="${PART}-tail9"', ["-tail9", "n0t!real"]),
        ('token = "b1ue!"\ntoken += "horse"', ["b1ue!", "horse"]),
        (
            'v = "first value"\nv = "other one!"\npassword = v\nv = "third value"',
            ["other one!"],
        ),
        (
            "Connect to postgres://app:n0t!real9@db.example.org:5432/shop today.",
            ["n0t!real9"],
        ),
        (
            "CACHE=redis://:b1ue!horse@example.org/0?pwd=n0t!real9",
            ["b1ue!horse", "n0t!real9"],
        ),
        (
            'word = "b1ue!horse"\ndsn = f"mysql://app:{word}@example.org"',
            ["b1ue!horse"],
        ),
        ("define('DB_PASSWORD', 'b1ue horse');", ["b1ue horse"]),
        ('value = os.getenv("API_TOKEN", "fall back #9")', ["fall back #9"]),
        ('String word = "b1ue!horse";\nsource.setPassword(word);', ["b1ue!horse"]),
        (
            '#define WIFI_PASS "b1ue!horse"\nENV SIGNING_KEY n0t!real9',
            ["b1ue!horse", "n0t!real9"],
        ),
        ("backup --user somebody --password n0t!real9 --quiet", ["n0t!real9"]),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, expected):
    assert literals(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        'greeting = "blue horse #7"; keyboard = "qwerty layout"',
        'password_prompt = "Enter it here"; tokenizer = "byte pairs!"; compass = "north-west"',
        'password = os.environ["DB_PASSWORD"]\ntoken = fetch_it("some scope")\nsecret = settings.value',
        'password = "${DB_PASSWORD}"\ntoken = "<your token>"\nsecret = "$FROM_VAULT"\npwd = "********"',
        'if password == "blue horse #7": pass',
        "The secret: nobody really knows.",
        "https://example.org:8080/@somebody and ssh://git@example.org:22 and amqp://app:${FROM_VAULT}@example.org",
        'columns = ("password", "created_on"); user.setPassword(typed); field.setPasswordPrompt("Enter it here")',
        "Give --password together with --token --verbose9 to log in.",
    ],
)
def test_ignores_non_sensitive_literals(text):
    assert literals(text) == []


def test_scans_adversarial_input_in_linear_time():
    self_concat_source = 'a = "b1ue!horse"\n' + "a = a + a\n" * 20_000 + "password = a"
    assert literals(self_concat_source) == ["b1ue!horse"]
    assert (
        literals(
            "token "
            + "a" * 500_000
            + " " * 500_000
            + '"' * 1001
            + "= "
            + "x=(" * 50_000
        )
        == []
    )
    assert (
        literals("token " + "x=1 + " * 50_000)
        == literals("token " + "x=" * 100_000 + "(")
        == []
    )
    assert (
        literals("x=a://b:" * 50_000)
        == literals("://:" * 100_000)
        == literals("token " + ".set" * 100_000)
        == []
    )


def test_redacts_all_findings_and_preserves_other_text(spark):
    docs = with_clashing_columns(documents(spark, TEXTS), "secrets")
    redacted_df = redact_secrets(docs, "*")
    texts = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert texts[0] == f'😀é ToKeN = "*" and {"b" * 23} and * but not AKIA{"Q" * 15}'
    assert texts[2].endswith(" passwd:*") and texts[3:] == [
        'head = "*"\nlogin(password=head + "*")',
        *EDGE_CASE_TEXTS,
    ]
    assert_columns_preserved(redacted_df, "secrets")
    findings = find_secrets(docs).filter("doc_id = 3").first().secrets
    assert [(finding.kind, finding.target) for finding in findings] == [
        ("literal", "password")
    ] * 2


def test_empty_input_returns_no_rows(spark):
    assert redact_secrets(find_secrets(documents(spark, []))).collect() == []
