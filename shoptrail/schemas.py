"""Schemas for the raw inputs, typed inputs and result tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shoptrail.functions.buckets import SESSION_COUNTERS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(10, 2)
MONEY = DecimalType(30, 2)
TEXT_LIST = ArrayType(TEXT)


def schema(*parts: StructType, **columns: DataType) -> StructType:
    """Merge ``parts``, then ``columns``. A duplicate name keeps its first position and last type."""
    field_types = {
        field.name: field.dataType for part in parts for field in part
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


RAW_EVENTS = schema(
    event_time=TEXT,
    event_type=TEXT,
    product_id=LONG,
    category_id=LONG,
    category_code=TEXT,
    brand=TEXT,
    price=PRICE,
    user_id=LONG,
    user_session=TEXT,
)

RAW_ACTIONS = schema(
    date=TEXT,
    user_id=LONG,
    session_id=TEXT,
    page_id=LONG,
    action_time=TEXT,
    search_keyword=TEXT,
    click_category_id=TEXT,
    click_product_id=LONG,
    order_category_ids=TEXT,
    order_product_ids=TEXT,
    pay_category_ids=TEXT,
    pay_product_ids=TEXT,
    city_id=LONG,
)

USERS = schema(
    user_id=LONG,
    username=TEXT,
    name=TEXT,
    age=INT,
    professional=TEXT,
    city=TEXT,
    sex=TEXT,
)

TASKS = schema(
    task_id=LONG,
    task_name=TEXT,
    task_type=TEXT,
    task_param=TEXT,
    create_time=TIMESTAMP_NTZ,
    finish_time=TIMESTAMP_NTZ,
    status=TEXT,
)

LINE_KEY = schema(file_name=TEXT, line_no=LONG)
LINES = schema(LINE_KEY, delivered_at=TIMESTAMP_NTZ, line=TEXT)

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

EVENTS = schema(RAW_EVENTS, event_time=TIMESTAMP, category=TEXT)
DATED_EVENTS = schema(EVENTS, time_text=TEXT, date=DATE)
STORED_EVENTS = schema(DATED_EVENTS, day=DATE)
ACTIONS = schema(
    RAW_ACTIONS,
    date=DATE,
    action_time=TIMESTAMP,
    **dict.fromkeys(ID_LIST_COLUMNS, TEXT_LIST),
)

SESSION_STATS = schema(**dict.fromkeys(SESSION_COUNTERS, LONG))
POPULARITY = schema(click_count=LONG, order_count=LONG, pay_count=LONG)
CATEGORY_RANKING = schema(schema(category_id=TEXT, rank=INT), POPULARITY)
CONVERSION = schema(
    page_flow=TEXT, step=INT, from_sessions=LONG, hop_sessions=LONG, convert_rate=DOUBLE
)
USER_TOTALS = schema(
    user_id=LONG,
    view_count=LONG,
    cart_count=LONG,
    purchase_count=LONG,
    total_spend=MONEY,
)
SESSION_SUMMARIES = schema(
    session_id=TEXT,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    visit_length=LONG,
    step_length=LONG,
    action_count=LONG,
    search_keywords=TEXT,
    click_category_ids=TEXT,
)

TASK_KEY = schema(task_id=LONG)

RESULT_TABLES = {
    "session_aggr_stat": schema(TASK_KEY, SESSION_STATS),
    "top10_category": schema(TASK_KEY, CATEGORY_RANKING),
    "page_convert_rate": schema(TASK_KEY, CONVERSION),
    "session_random_extract": schema(
        TASK_KEY,
        session_id=TEXT,
        start_time=TIMESTAMP,
        end_time=TIMESTAMP,
        search_keywords=TEXT,
        click_category_ids=TEXT,
    ),
    "session_detail": schema(
        TASK_KEY,
        user_id=LONG,
        session_id=TEXT,
        page_id=LONG,
        action_time=TIMESTAMP,
        search_keyword=TEXT,
        click_category_id=TEXT,
        click_product_id=LONG,
        **dict.fromkeys(ID_LIST_COLUMNS, TEXT),
    ),
    "user_level_stat": schema(
        TASK_KEY, user_level=TEXT, user_count=LONG, avg_spend=DOUBLE
    ),
    "product_association": schema(
        TASK_KEY,
        rank=INT,
        antecedent=TEXT,
        consequent=TEXT,
        support=DOUBLE,
        confidence=DOUBLE,
        lift=DOUBLE,
    ),
}
