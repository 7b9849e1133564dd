"""Constants of the advice service.

The quota and the fitted power-transform lambdas are the service's current
settings; every operator takes them as parameters and uses these only as
defaults.
"""

from pyspark.sql import types as T

# Lifetime number of request messages served per client.
QUOTA = 5

# Fitted Box-Cox lambdas: income first, then wealth.
LAMBDA_INCOME = 0.3026418664067109
LAMBDA_WEALTH = 0.1336735055366279

# The request table: column order and types.  Keys are 64-bit so that client
# ids above 2^24 (which a 32-bit float would corrupt) keep every digit.
NEEDS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("family_members", T.IntegerType()),
    T.StructField("financial_education", T.DoubleType()),
    T.StructField("risk_propensity", T.DoubleType()),
    T.StructField("income", T.DoubleType()),
    T.StructField("wealth", T.DoubleType()),
    T.StructField("income_investment", T.IntegerType()),
    T.StructField("accumulation_investment", T.IntegerType()),
    T.StructField("financial_status", T.DoubleType()),
    T.StructField("client_id", T.LongType(), False),
])
NEEDS_COLUMNS = [f.name for f in NEEDS_SCHEMA.fields]

# Answers a request must carry to be scored.
REQUIRED_ANSWERS = [
    "age", "gender", "family_members", "financial_education",
    "income", "wealth", "income_investment", "accumulation_investment",
]
FLOAT_ANSWERS = ["financial_education", "income", "wealth"]

# Model input slots, in the order the network expects them.
FEATURE_SLOTS = [
    "age", "gender", "family_members", "financial_education",
    "income_bc", "wealth_bc", "income_investment", "accumulation_investment",
    "financial_status",
]

# Closed ranges the request form allows for each answer.
ANSWER_RANGES = {
    "age": (18, 90),
    "gender": (0, 1),
    "family_members": (0, 5),
    "financial_education": (0.036098897, 0.902932641),
    "income": (1.537764666, 365.3233855),
    "wealth": (1.057414979, 2233.228433),
    "income_investment": (0, 1),
    "accumulation_investment": (0, 1),
}

# The fixed schema of a notification message value.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.LongType()),
])

# Records as a Kafka source returns them.
NOTIFICATION_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Order in which messages are served: record time, then position in the log.
MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]
RECORD_KEY = ["topic", "partition", "offset"]

DEFAULT_TOPIC = "notifications"
