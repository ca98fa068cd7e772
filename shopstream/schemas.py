"""Record schemas of the shop topics and of the published records."""

from pyspark.sql import types as T

# Kafka-style record metadata carried by every topic table.
RECORD_ID = ["topic_partition", "record_offset"]

ADDRESS = T.StructType([
    T.StructField("street", T.StringType()),
    T.StructField("houseNr", T.StringType()),
    T.StructField("zipCode", T.StringType()),
])

# The strict ten-field click record (its Avro form has the same fields).
CLICK_FIELDS = ["clickId", "userId", "ip", "knownIp", "request", "status", "bytes",
                "productId", "referrer", "userAgent"]
CLICK = T.StructType([
    T.StructField("clickId", T.StringType(), False),
    T.StructField("userId", T.StringType(), False),
    T.StructField("ip", T.StringType(), False),
    T.StructField("knownIp", T.BooleanType(), False),
    T.StructField("request", T.StringType(), False),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("bytes", T.IntegerType(), False),
    T.StructField("productId", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("userAgent", T.StringType()),
])

# Avro schema of the click record, used when writing Avro files.
CLICK_AVRO_SCHEMA = """{
  "type": "record", "name": "ClickAvro", "namespace": "shop.clicks",
  "fields": [
    {"name": "clickId", "type": "string"},
    {"name": "userId", "type": "string"},
    {"name": "ip", "type": "string"},
    {"name": "knownIp", "type": "boolean"},
    {"name": "request", "type": "string"},
    {"name": "status", "type": "int"},
    {"name": "bytes", "type": "int"},
    {"name": "productId", "type": ["null", "string"], "default": null},
    {"name": "referrer", "type": ["null", "string"], "default": null},
    {"name": "userAgent", "type": ["null", "string"], "default": null},
    {"name": "record_key", "type": ["null", "string"], "default": null},
    {"name": "record_ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
    {"name": "topic_partition", "type": "int"},
    {"name": "record_offset", "type": "long"}
  ]
}"""

# A priced cart event as carried in a cart's item log.
CART_ITEM = T.StructType([
    T.StructField("cartID", T.StringType()),
    T.StructField("articleID", T.StringType()),
    T.StructField("changeType", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
])
CART_ITEM_FIELDS = [f.name for f in CART_ITEM.fields]

ITEM_REF = T.StructType([
    T.StructField("articleID", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

USER_FIELDS = ["ID", "name", "mail", "address", "phone"]
ARTICLE_FIELDS = ["articleID", "name", "category", "price", "description"]
FEED_FIELDS = ["articleId", "name", "category", "price", "stock", "description"]

# Exact money: prices carry at most a few decimals, sums are done in this type
# and published as double so thresholds cannot depend on summation order.
MONEY = T.DecimalType(38, 6)

# Tables holding raw topic records, by name.
TOPIC_TABLES = ["click_records", "cart_events", "order_events", "user_changes",
                "article_changes", "article_feed"]
