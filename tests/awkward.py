"""Small synthetic input tables with a high proportion of edge cases.

Numbers are multiples of 0.25, so floating-point sums are exact in any order and ties are preserved.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import files_to_line_rows

NAN, INF = float("nan"), float("inf")

SHARED_ACCOUNT = "shared"
# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = [
    None,
    "",
    " a",
    "a",
    "A",
    "a ",
    "x" * 600,
    *(f"u{n}" for n in range(45)),
    "\uff5e",
    "\U0001f3b5",
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -0.0, -2.5, 0.75, 2.0**31]
EDGE_CASE_DATES = [
    None,
    NAN,
    INF,
    0.0,
    -20240105.0,
    240315.0,
    20240230.0,
    20230229.0,
    20241301.0,
    20240100.0,
    20240115.5,
    99999999.0,
    1e30,
]
CITIES = [
    None,
    "1",
    "1",
    "1",
    "07",
    "7",
    "7.0",
    "",
    "*",
    "unknown",
    "\uff5e",
    "\U0001f3b5",
]
GENDERS = [None, "male", "female", "Male", " male", "FÉMININ", "", "Unknown"]

# Deliberately corrupted CSV files.
CSV_FILES = {
    "train/a.csv": [
        "\ufeffMSNO, Is_Churn ",
        "a,1",
        "b,0",
        "b,0",
        "",
        "   ",
        '"c","1"',
        "d",
        "e,",
        ",1",
        "f,yes",
        "g,1,",
        '"h,1',
        "MSNO, Is_Churn ",
        'i,"NA"',
        "j, 1e0 ",
        "k, ",
        'l"m,1',
        '"n" ,1',
        '"""",+.5',
    ],
    "train/header only.csv": ["is_churn,msno"],
    "members/a.csv": [
        '"msno",city,bd,gender,registered_via,registration_init_time',
        'a,07,18,"x, ""y""",3,20131223',
        "b, 7 ,0x1F,,3,1",
        "c,NA,NaN,None,null,NULL",
        "d,na,1d,m,3,2f",
        "e,1,Infinity,m,3,1",
        'f,"",-1.,\U0001f3b5\u2028,N/A,2.0E7',
        "g,1,\u0661\u0662,m,3,1",
        "h,1,1 200,m,3,1,2",
        '"' + 'x""' * 20_000 + '",1,30,m,3,1',
        '"' + "y," * 20_000,
    ],
    "members/deep/b.csv": [
        "BD,msno,bd,Extra.Score",
        "20,i,junk,5",
        "junk,j,20,bad",
        "21,k,22,bad",
    ],
    "payments/a.csv": [
        "msno,transaction_date,actual_amount_paid,payment_method_id",
        "a,20240301,149,05",
        "b,20240230,0,",
        "c,20240310,NA ,41",
    ],
    "user_logs/a.csv": [
        "msno,date,num_100,total_secs",
        "a,20240301,3,10.5",
        "a,20240301,3,10.5",
        "A,20240320,,nan",
    ],
    "user_logs/b.csv": ["total_secs,msno", "1,a", "x,b", "2,"],
    "user_logs/c.csv": ["msno,date"],
    "notes/readme.txt": ['Not a feed, with "one quote', "1,2,3"],
    "training/a.csv": ["msno,is_churn", "z,1"],
    "train": ["msno,is_churn", "z,1"],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, invalid values and one hot key holding a third of the rows."""
    rng = random.Random(seed)

    def random_msno():
        return SHARED_ACCOUNT if rng.random() < 1 / 3 else rng.choice(IDS)

    def random_number(*typical_values):
        return (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.08
            else float(rng.choice(typical_values))
        )

    def noisy_yyyymmdd(day):
        return (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.08
            else float(day.strftime("%Y%m%d"))
        )

    def random_load_date(day):
        return day + timedelta(rng.choice([1, 1, 1, 1, 0, -3, 2, 7, 8, 45]))

    def random_label():
        return random_number(0, 0, 0, 1, 1, 2)

    def make_profile():
        return {
            "city": rng.choice(CITIES),
            "bd": random_number(
                0, 9.75, 10, 17.75, 18, 25, 25.25, 35, 50, 80, 90, 90.25, 1990
            ),
            "gender": rng.choice(GENDERS),
            "registered_via": rng.choice([None, "3", "10", "9"]),
            "registration_init_time": noisy_yyyymmdd(
                date(2020, 1, 1) + timedelta(rng.randrange(999))
            ),
        }

    def make_payment():
        day = date(2023, 1, 1) + timedelta(
            rng.randrange(92) * 5 + rng.choice([0, 0, 0, 1])
        )
        return {
            "msno": random_msno(),
            "payment_method_id": rng.choice([None, "", "41", "05"]),
            "payment_plan_days": random_number(30, 30, 7, 90, 0),
            "plan_list_price": random_number(149),
            "actual_amount_paid": random_number(149, 149, 99, 0, -149),
            "is_auto_renew": random_number(0, 1),
            "transaction_date": noisy_yyyymmdd(day),
            "membership_expire_date": noisy_yyyymmdd(
                day + timedelta(rng.choice([30] * 9 + [0, 4, 5, -1] * 5 + [5000]))
            ),
            "is_cancel": random_number(0, 0, 0, 0, 1, 1, 2),
            "loaded_on": random_load_date(day),
        }

    def make_log():
        day = date(2024, 1, 1) + timedelta(rng.choice([*range(25), *range(62, 90)]))
        counts = {
            name: random_number(0, 1, 2, 9)
            for name in ("num_25", "num_50", "num_75", "num_985", "num_100", "num_unq")
        }
        secs = random_number(rng.randrange(40_000) / 4, rng.randrange(400) / 4, 86_400)
        return {
            "msno": random_msno(),
            "date": noisy_yyyymmdd(day),
            **counts,
            "total_secs": secs,
            "loaded_on": random_load_date(day),
        }

    def make_update(update_id):
        is_deleted = rng.random() < 0.2
        cdc_fields = {
            "changed_at": datetime(2024, 3, 10, rng.randrange(4), 30),
            "is_deleted": is_deleted,
        }
        return {
            "update_id": update_id,
            "msno": random_msno(),
            **cdc_fields,
            **({} if is_deleted else make_profile()),
        }

    def make_score():
        run_index = rng.randrange(4)
        score = (
            random_number(
                0, 1, 0.5, 0.2, 0.3, 0.05, 0.15, -1, rng.random(), rng.random()
            )
            if run_index
            else 0.5
        )
        return {
            "msno": random_msno(),
            "run_id": "cabd"[run_index],
            "scored_on": date(2024, 3, 1 + run_index // 2),
            "score": score,
        }

    def make_run_record():
        name = rng.choice(
            [
                "learning_rate",
                "input_rows",
                *(f"fold_{fold}_auc" for fold in range(1, 7)),
            ]
        )
        return {
            "run_id": f"r{rng.randrange(12)}",
            "kind": rng.choice(["metric", "metric", "param"]),
            "name": name,
            "number": random_number(0.5, 0.75),
            "logged_at": datetime(2024, 1, rng.randint(1, 2)),
        }

    def make_play():
        offset = timedelta(
            minutes=30 * rng.randrange(160), seconds=rng.choice([-1, 0, 0, 1, 900])
        )
        started_at = datetime(2024, 2, 28, 12) + offset
        return {
            "msno": rng.choice([SHARED_ACCOUNT, *IDS[:4], random_msno()]),
            "started_at": None if rng.random() < 0.05 else started_at,
            "song_id": rng.choice([None, "", "s1", "S1", "s2"]),
            "secs_played": random_number(30, 200.5),
            "loaded_on": random_load_date(started_at.date()),
        }

    def with_duplicates(rows):
        duplicates = rng.choices(rows, k=len(rows) // 8)
        return rows + [
            (
                {**row, "loaded_on": random_load_date(row["loaded_on"])}
                if "loaded_on" in row
                else row
            )
            for row in duplicates
        ]

    all_ids = [*IDS, SHARED_ACCOUNT, SHARED_ACCOUNT, "idle"]
    return {
        "train": with_duplicates(
            [
                {"msno": rng.choice(all_ids), "is_churn": random_label()}
                for _ in range(90)
            ]
        ),
        "members": with_duplicates(
            [{"msno": rng.choice(all_ids), **make_profile()} for _ in range(70)]
        ),
        "payments": with_duplicates([make_payment() for _ in range(900)]),
        "user_logs": with_duplicates([make_log() for _ in range(450)]),
        "member_updates": with_duplicates(
            [make_update(update_id) for update_id in range(60)]
        ),
        "past_scores": with_duplicates([make_score() for _ in range(400)]),
        "run_records": with_duplicates([make_run_record() for _ in range(400)]),
        "play_events": with_duplicates([make_play() for _ in range(700)]),
        "csv_lines": files_to_line_rows(CSV_FILES),
    }
