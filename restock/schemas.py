"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_NUMBER = DoubleType()
_ID = LongType()
_DAY, _MOMENT = DateType(), TimestampNTZType()


def _build_schema(base: StructType | None = None, **columns: DataType) -> StructType:
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


ITEM = _build_schema(item_code=_TEXT, item_name=_TEXT, brand=_TEXT)

BIN = _build_schema(
    item_code=_TEXT,
    warehouse=_TEXT,
    actual_qty=_NUMBER,
    reserved_qty=_NUMBER,
    valuation_rate=_NUMBER,
    stock_value=_NUMBER,
)

# Store the source ERP response ID with each bin so that an older response cannot overwrite it.
STORED_BIN = _build_schema(BIN, response_id=_ID)

SALE = _build_schema(
    item_code=_TEXT,
    invoice=_TEXT,
    posting_date=_MOMENT,
    customer_group=_TEXT,
    customer=_TEXT,
    mode_of_payment=_TEXT,
    company=_TEXT,
    stock_qty=_NUMBER,
    rate=_NUMBER,
    amount=_NUMBER,
    vat_5_rate=_NUMBER,
    vat_5_amount=_NUMBER,
    total_tax=_NUMBER,
    total_other_charges=_NUMBER,
    total=_NUMBER,
)

INVOICE_LINE = _build_schema(SALE, entered_at=_MOMENT)

ERP_RESPONSE = _build_schema(
    response_id=_ID,
    pull_id=_ID,
    resource=_TEXT,
    limit_start=_ID,
    fetched_at=_MOMENT,
    http_status=IntegerType(),
    body=_TEXT,
)

SALES_EXPORT = _build_schema(
    export_id=_ID, file_name=_TEXT, exported_at=_MOMENT, csv_bytes=BinaryType()
)

IMPORTED_FILE = _build_schema(digest=_TEXT, export_id=_ID)

PURCHASE_LINE = _build_schema(
    po_line_id=_ID,
    purchase_order=_TEXT,
    supplier_name=_TEXT,
    company=_TEXT,
    status=_TEXT,
    item_code=_TEXT,
    ordered_on=_DAY,
    due_on=_DAY,
    received_on=_DAY,
    qty=_NUMBER,
    received_qty=_NUMBER,
    rate=_NUMBER,
)

MARKET_RULE = _build_schema(
    rule_id=_ID, market=_TEXT, rule_kind=_TEXT, rule_value=_TEXT
)

INPUT_TABLES = {
    "invoice_lines": INVOICE_LINE,
    "item_master": ITEM,
    "stock_bins": BIN,
    "erp_pages": ERP_RESPONSE,
    "sales_exports": SALES_EXPORT,
    "purchase_lines": PURCHASE_LINE,
    "market_rules": MARKET_RULE,
}
