"""Fuzz the parsers with randomly mutated synthetic input and compare them with Python's standard library."""

import json
import random
import re
from datetime import UTC, datetime

from tests.awkward import RESPONSE_BODIES, MALFORMED_PARAMETERS, PURCHASE_VALUES
from tests.support import make_dataframe, to_sorted_tuples
from touchledger.operators.campaigns import extract_campaign_params
from touchledger.operators.cleaning import parse_event_times
from touchledger.operators.replies import classify_responses, with_warnings


def mutate_texts(
    texts: list[str | None], alphabet: str, num_samples: int = 6000
) -> list[str]:
    rng = random.Random(6)
    texts = list(filter(None, texts))
    results = set(texts)
    for text in rng.choices(texts, k=num_samples):
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randrange(2) :]
            )
        results.add(text)
    return sorted(results)


def parse_strict_json_object(text: str, allow_repeats: bool) -> dict | None:
    def build_object(pairs: list) -> dict:
        if not allow_repeats and len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(text, object_pairs_hook=build_object, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def only(expected_type: type, value):
    return value if type(value) is expected_type else None


def test_campaign_param_extraction_matches_reference(spark):
    values = [
        "a\\é\n",
        "",
        62000012022071234567890,
        -5,
        10**45,
        True,
        None,
        ["x", {"y": False}],
    ]
    texts = mutate_texts(
        [
            *MALFORMED_PARAMETERS,
            *(json.dumps({"ad_id": value, "z": 1}) for value in values),
        ],
        '{}[]",:\\ 0a\t',
    )
    parsed_df = extract_campaign_params(
        make_dataframe(
            spark, "text string, query_parameters string", zip(texts, texts)
        ),
        ["ad_id"],
    )
    for text, is_parsed, ad_id in to_sorted_tuples(parsed_df):
        parameters = parse_strict_json_object(text, allow_repeats=False)
        value = (parameters or {}).get("ad_id")
        if not isinstance(value, str | None):
            value = json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        assert (is_parsed, ad_id) == (parameters is not None, value), text


def test_response_parsing_matches_reference(spark):
    rows = [
        (body, 200, None) for body in mutate_texts(RESPONSE_BODIES, '{}[]",:\\ 0s\n')
    ]
    responses_df = with_warnings(
        classify_responses(
            make_dataframe(
                spark, "body string, status int, transport_error string", rows
            )
        )
    )
    for body, *actual in to_sorted_tuples(
        responses_df, "body", "failure_kind", "error_code", "error_message", "warnings"
    ):
        response = parse_strict_json_object(body, allow_repeats=True) or {}
        error = only(dict, response.get("error")) or {}
        warnings = [
            {"message_no": message_no, "message": only(str, entry.get("message"))}
            for message_no, entry in enumerate(
                only(list, response.get("messages")) or [], start=1
            )
            if isinstance(entry, dict) and entry.get("type") == "warning"
        ]
        expected_failure = [
            "api",
            only(int, error.get("code")),
            only(str, error.get("message")),
            [],
        ]
        assert actual == (
            [None, None, None, warnings]
            if response.get("error") is None
            else expected_failure
        ), body


def parse_event_time_reference(text: str) -> int | None:
    text = text.strip()
    try:
        if re.fullmatch(r"[\d.eE+-]+", text) and not re.match(r"\d+-", text):
            return int(float(text)) if abs(float(text)) < 1e15 else None
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?",
            text,
        ):
            parsed_time = datetime.fromisoformat(text).replace(microsecond=0)
            return int(
                parsed_time.replace(tzinfo=parsed_time.tzinfo or UTC).timestamp()
            )
        if date_match := re.fullmatch(
            r"(\d\d?)/(\d\d?)/(\d{4})(?: (\d\d?):(\d\d)(?::(\d\d))?)?", text
        ):
            month, day, year, *time_parts = map(int, date_match.groups("0"))
            return int(datetime(year, month, day, *time_parts, tzinfo=UTC).timestamp())
    except ValueError:
        pass
    return None


def test_event_time_parsing_matches_reference(spark):
    texts = mutate_texts(
        [*PURCHASE_VALUES["event_time"], "02/29/2024 23:59:59", "0001-01-01"],
        "0123569-+:/.eTZ ",
    )
    parsed_df = parse_event_times(
        make_dataframe(spark, "text string, event_time string", zip(texts, texts))
    )
    assert dict(to_sorted_tuples(parsed_df)) == {
        text: parse_event_time_reference(text) or None for text in texts
    }
