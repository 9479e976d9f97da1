"""Accounts that differ by typing errors, against comparing every two accounts."""

import random

from freightlens import schemas
from freightlens.operators.accounts import mistyped_accounts
from tests.frames import frame
from tests.plan_metrics import operator_metrics


def account(key, name, email, city="Lowvale", kind="B2C"):
    return {"customer_id": key, "customer_name": name, "email": email, "city": city, "country": "A", "customerType": kind}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def pairs(spark, rows, **options):
    return sorted(map(tuple, mistyped_accounts(frame(spark, schemas.CUSTOMERS, rows), **options).collect()))


def test_one_and_two_errors_in_either_field(spark):
    rows = [
        account(10, "Zoë Marwood", "zoe@mail.test"),
        account(-10, " zo Marwood", "ZOE@mail.test "),
        account(11, "Zoe Marwood", "zoe@mail.test"),
        account(12, "ZOË MARWOOD", "zoe@mial.test"),
        account(13, "Zoë Marwood", "zoe@mail.test"),
        account(14, "Zoë Marwod", "zoe@mail.test", city="Eastfield"),
        account(15, "Zoë Marwod", "zoe@mail.test", city=None),
        account(16, "Zoë Marwod", " "),
        account(17, "Zoë Marwod", None),
    ]
    assert pairs(spark, rows) == [(-10, 10, 1), (-10, 11, 1), (-10, 13, 1), (10, 11, 1), (10, 12, 2), (11, 13, 1), (12, 13, 2)]


def test_random_accounts_match_comparing_all(spark):
    rng = random.Random(5)

    def mistyped(text):
        for _ in range(rng.randrange(3)):
            i = rng.randrange(len(text) + 1)
            text = text[:i] + rng.choice(["", "a", "é", "𝒳"]) + text[i + rng.randrange(2) :]
        return text

    rows = [account(i, mistyped("Ada Pem"), mistyped("ada@b.test"), kind=rng.choice(["B2B", "B2C"])) for i in range(120)]
    expected = []
    for a in rows:
        for b in rows:
            if a["customer_id"] < b["customer_id"] and a["customerType"] == b["customerType"]:
                n = sum(edits(a[c].strip(" ").lower(), b[c].strip(" ").lower()) for c in ("customer_name", "email"))
                if 1 <= n <= 2:
                    expected.append((a["customer_id"], b["customer_id"], n))
    assert expected
    assert pairs(spark, rows) == sorted(expected)
    # Large groups are split further, without losing a pair.
    assert pairs(spark, rows, group_limit=3) == sorted(expected)


def test_common_names_need_few_rows(spark):
    """Many people of one city share a name; that alone mustn't multiply the rows."""
    rng = random.Random(6)
    # Made-up emails, all far apart.
    rows = [account(i, "Ada Pemberly", "".join(rng.choices("abcdefghij", k=24)) + "@mail.test") for i in range(200)]
    found = mistyped_accounts(frame(spark, schemas.CUSTOMERS, [*rows, account(-1, "Ada Pemberly", rows[1]["email"][1:])]))
    most = max(operator_metrics(found, "numOutputRows"))
    assert 10 * len(rows) < most < 100 * len(rows)


def test_no_accounts(spark):
    assert pairs(spark, []) == []
