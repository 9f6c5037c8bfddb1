"""Small invented inputs with the traps of the real tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Made-up attendance lines: namesakes within and across departments, one employee on two days.
ATTENDANCE_SMALL = [
    "100001AA,Ada,10,Accounts,1-02-2021",
    "100002BB,Bo,10,Accounts,1-02-2021",
    "100003CC,Bo,10,Accounts,1-02-2021",
    "100004DD,Ada,20,HR,1-02-2021",
    "100005EE,Cy,30,Finance,1-02-2021",
    "100001AA,Ada,10,Accounts,13-02-2021",
    "100002BB,Bo,10,Accounts,13-02-2021",
    "100006FF,Di,10,Accounts,13-02-2021",
    "100005EE,Cy,30,Finance,13-02-2021",
]

# Made-up odd attendance lines, each with the rule it exercises.
ATTENDANCE_ODD = [
    "employee_id,name,dept_id,dept,day",          # header
    "100007GG,Eve,10,Accounts,2-02-2021\r",       # trailing CR, valid
    "100008HH,Fay,10,accounts,2-02-2021",         # lower-case dept
    "100009II,Gus,10, Accounts,2-02-2021",        # padded dept
    '100010JJ,"Ng, Jr",10,Accounts,2-02-2021',    # quoted comma shifts fields
    "100011KK,Hal,1O,Accounts,2-02-2021",         # bad dept_id
    "100012LL,Ida,10,Accounts,31-02-2021",        # impossible day
    "100013MM,Jo,10,Accounts",                    # four fields
    "100014NN,Kim",                               # two fields
    "",                                           # blank
    "   ",                                        # all spaces
    "100015OO,O'Neil,10,Accounts,3-02-2021",      # quote: cannot be rendered
    "100016PP,Zoë,10,Accounts,3-02-2021,late remark",  # extra field, non-ASCII name
]


def attendance_lines(spark: SparkSession, lines: list[str], path: str = "attendance/2021-02-13/site_00_0.csv") -> DataFrame:
    rows = [(path, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no bigint, line string")


# Made-up sales lines (store, city, product, category, pieces, buy, sell, epoch seconds).
SALES_SMALL = [
    "STR_1,Bangalore,PR_001,Kitchen,2,10,15,1700000000",
    "STR_1,Bangalore,PR_002,Fashion,1,30,26,1700000009",
    "STR_2,Mumbai,PR_001,Kitchen,3,20,20,1700000010",
    "STR_3,Pune,PR_003,Groceries,9,10,80,1700009999",
    "STR_1,Bangalore,PR_003,Groceries,4,11,36,1700000025",
    "STR_1,Bangalore,PR_002,Fashion,1,12,13,1700000001",
    "STR_1,Bangalore,PR_002,Fashion,10,10,30,1700000002",
    "STR_2,Mumbai,PR_004,Education,7,10,11,1699999005",
    "STR_2,Mumbai,PR_004,Education,5,40,50,1700000060",
]

# Expected batch sliding-window profit: (store, window start - 1700000000, profit).
SALES_SMALL_WINDOWS = [
    ("STR_1", -20, 207), ("STR_1", -10, 207), ("STR_1", 0, 307), ("STR_1", 10, 100), ("STR_1", 20, 100),
    ("STR_2", -1020, 7), ("STR_2", -1010, 7), ("STR_2", -1000, 7), ("STR_2", -10, 0), ("STR_2", 0, 0),
    ("STR_2", 10, 0), ("STR_2", 40, 50), ("STR_2", 50, 50), ("STR_2", 60, 50),
]


def messages(spark: SparkSession, payloads: list[bytes], start_id: int = 1, start_ts: int = 1_700_000_000) -> DataFrame:
    import datetime as dt
    rows = [(str(start_id + i), dt.datetime.fromtimestamp(start_ts + i, dt.timezone.utc), bytearray(p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id string, publish_ts timestamp, payload binary")
