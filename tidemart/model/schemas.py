"""Explicit schemas for all tables. Reads always use these instead of schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
FLAG = BooleanType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
LSN = BinaryType()
MONEY = DecimalType(19, 4)
TOTAL = DecimalType(29, 4)
DOUBLE = DoubleType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the columns in `types`."""
    inherited = [field for schema in base_schemas for field in schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in types.items()]
    )


# Source tables. The first column of each is its primary key.

PRODUCT = columns(
    product_id=ID,
    product_name=TEXT,
    product_number=TEXT,
    color=TEXT,
    standard_cost=MONEY,
    list_price=MONEY,
    product_subcategory_id=ID,
    product_model_id=ID,
    sell_start_date=DATE,
    sell_end_date=DATE,
    discontinued_date=DATE,
)
CUSTOMER = columns(
    customer_id=ID,
    person_id=ID,
    store_id=ID,
    territory_id=ID,
    account_number=TEXT,
    customer_type=TEXT,
)
ORDER_HEADER = columns(
    sales_order_id=ID,
    revision_number=SMALLINT,
    order_date=DATE,
    due_date=DATE,
    ship_date=DATE,
    order_status=SMALLINT,
    online_order_flag=FLAG,
    customer_id=ID,
    territory_id=ID,
    sub_total=MONEY,
    tax_amt=MONEY,
    freight=MONEY,
    total_due=MONEY,
)
ORDER_DETAIL = columns(
    sales_order_detail_id=ID,
    sales_order_id=ID,
    order_qty=SMALLINT,
    product_id=ID,
    unit_price=MONEY,
    unit_price_discount=MONEY,
    line_total=MONEY,
)

# Metadata columns that CDC feeds, staging tables and quarantine tables add to a source row.

LOG_POSITION = columns(start_lsn=LSN, seqval=INT, cdc_op=INT, ingest_date=DATE)
STAGING_METADATA = columns(
    operation_type=TEXT, row_hash=TEXT, source_file=TEXT, processing_date=TIME
)
VALIDATION_ERRORS = ArrayType(columns(column_name=TEXT, fault=TEXT, cut_value=TEXT))
QUARANTINE_METADATA = columns(faults=VALIDATION_ERRORS, batch_id=ID)

# Silver.

VALIDITY = columns(valid_from=TIME, valid_to=TIME, is_current=FLAG)
LOAD_METADATA = columns(load_lsn=LSN, load_ts=TIME, batch_id=ID)
SILVER_PRODUCT = columns(PRODUCT, VALIDITY, LOAD_METADATA)
SILVER_CUSTOMER = columns(CUSTOMER, VALIDITY, LOAD_METADATA)
ORDER_LINE = columns(
    sales_order_detail_id=ID,
    sales_order_id=ID,
    customer_id=ID,
    product_id=ID,
    order_date=DATE,
    ship_date=DATE,
    due_date=DATE,
    order_qty=SMALLINT,
    unit_price=MONEY,
    unit_price_discount=MONEY,
    line_total=MONEY,
    territory_id=ID,
)
SILVER_FACT = columns(ORDER_LINE, LOAD_METADATA)

# Gold.

GOLD_PRODUCT = columns(
    columns(
        product_key=ID,
        product_id=ID,
        product_name=TEXT,
        product_number=TEXT,
        color=TEXT,
        standard_cost=MONEY,
        list_price=MONEY,
        subcategory_name=TEXT,
        category_name=TEXT,
        product_category_id=ID,
        product_subcategory_id=ID,
    ),
    VALIDITY,
    load_lsn=LSN,
    load_ts=TIME,
)
GOLD_CUSTOMER = columns(
    columns(
        customer_key=ID,
        customer_id=ID,
        full_name=TEXT,
        account_number=TEXT,
        customer_type=TEXT,
        city=TEXT,
        state_province_name=TEXT,
        country_region_name=TEXT,
        territory_id=ID,
        territory_name=TEXT,
    ),
    VALIDITY,
    load_lsn=LSN,
    load_ts=TIME,
)
GOLD_TERRITORY = columns(
    territory_key=ID,
    territory_id=ID,
    territory_name=TEXT,
    country_region_code=TEXT,
    group_name=TEXT,
    load_ts=TIME,
)
GOLD_DATE = columns(
    date_key=INT,
    calendar_date=DATE,
    calendar_year=INT,
    calendar_quarter=INT,
    quarter_name=TEXT,
    calendar_month=INT,
    month_name=TEXT,
    day_of_week=INT,
    day_name=TEXT,
    is_weekend=FLAG,
    is_holiday=FLAG,
)
GOLD_SALES = columns(
    fact_key=ID,
    sales_order_detail_id=ID,
    sales_order_id=ID,
    product_key=ID,
    customer_key=ID,
    territory_key=ID,
    product_id=ID,
    customer_id=ID,
    territory_id=ID,
    order_date_key=INT,
    ship_date_key=INT,
    order_qty=INT,
    unit_price=MONEY,
    unit_price_discount=MONEY,
    line_total=MONEY,
    order_date=DATE,
    load_ts=TIME,
)
MONTHLY_PRODUCT_SALES = columns(
    month_start=DATE,
    product_id=ID,
    line_count=COUNT,
    total_quantity=COUNT,
    total_sales=TOTAL,
    batch_id=ID,
)

# Lookup tables and run history, supplied by external systems.

PERSON = columns(business_entity_id=ID, first_name=TEXT, last_name=TEXT)
CUSTOMER_ADDRESS = columns(
    customer_id=ID,
    address_id=ID,
    address_type_id=INT,
    city=TEXT,
    state_province_name=TEXT,
    country_region_name=TEXT,
)
PRODUCT_SUBCATEGORY = columns(
    product_subcategory_id=ID,
    subcategory_name=TEXT,
    product_category_id=ID,
    category_name=TEXT,
)
SALES_TERRITORY = columns(
    territory_id=ID, territory_name=TEXT, country_region_code=TEXT, group_name=TEXT
)
RUN_LOG = columns(
    run_id=TEXT,
    parent_run_id=TEXT,
    process_name=TEXT,
    run_status=TEXT,
    run_message=TEXT,
    run_start=TIME,
    run_end=TIME,
    last_updated=TIME,
    batch_id=ID,
    target_table=TEXT,
    audit_status=TEXT,
    rows_inserted=INT,
    rows_updated=INT,
    rows_deleted=INT,
    rows_closed=INT,
)

# Manual corrections for quarantined changes, covering every feed's key and required columns.
QUARANTINE_FIX = columns(
    columns(fix_id=ID, feed=TEXT, start_lsn=LSN, seqval=INT, cdc_op=INT),
    columns(product_id=ID, customer_id=ID, sales_order_id=ID, sales_order_detail_id=ID),
    columns(
        product_name=TEXT, product_number=TEXT, standard_cost=MONEY, list_price=MONEY
    ),
    columns(sell_start_date=DATE, account_number=TEXT, customer_type=TEXT),
    columns(order_date=DATE, due_date=DATE),
    columns(
        order_qty=SMALLINT,
        unit_price=MONEY,
        unit_price_discount=MONEY,
        line_total=MONEY,
    ),
)

# Control tables.

WATERMARK = columns(
    table_name=TEXT,
    capture_instance=TEXT,
    last_lsn=LSN,
    last_processed=TIME,
    batch_id=ID,
)
AUDIT = columns(
    audit_id=TEXT,
    batch_id=ID,
    process_name=TEXT,
    table_name=TEXT,
    rows_read=COUNT,
    rows_inserted=COUNT,
    rows_updated=COUNT,
    rows_deleted=COUNT,
    rows_closed=COUNT,
    rows_rejected=COUNT,
    rows_total=COUNT,
    total_sales=TOTAL,
    start_time=TIME,
    end_time=TIME,
    duration_seconds=DOUBLE,
    audit_status=TEXT,
    error_message=TEXT,
)
ERROR = columns(
    audit_id=TEXT,
    batch_id=ID,
    process_name=TEXT,
    table_name=TEXT,
    error_type=TEXT,
    error_message=TEXT,
    error_time=TIME,
)
