"""Column layout of network-flow exports and the column sets the jobs use.

This is the only module that knows the flow schema; every operator elsewhere takes
column lists and works on any table.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 49 fields of a probe export, in export order, with their Spark SQL types.
EXPORT_FIELDS: tuple[tuple[str, str], ...] = (
    ("srcip", "string"), ("sport", "string"), ("dstip", "string"), ("dsport", "string"),
    ("proto", "string"), ("state", "string"), ("dur", "float"), ("sbytes", "int"),
    ("dbytes", "int"), ("sttl", "int"), ("dttl", "int"), ("sloss", "int"), ("dloss", "int"),
    ("service", "string"), ("Sload", "float"), ("Dload", "float"), ("Spkts", "int"),
    ("Dpkts", "int"), ("swin", "int"), ("dwin", "int"), ("stcpb", "bigint"), ("dtcpb", "bigint"),
    ("smeansz", "int"), ("dmeansz", "int"), ("trans_depth", "int"), ("res_bdy_len", "int"),
    ("Sjit", "float"), ("Djit", "float"), ("Stime", "bigint"), ("Ltime", "bigint"),
    ("Sintpkt", "float"), ("Dintpkt", "float"), ("tcprtt", "float"), ("synack", "float"),
    ("ackdat", "float"), ("is_sm_ips_ports", "int"), ("ct_state_ttl", "int"),
    ("ct_flw_http_mthd", "int"), ("is_ftp_login", "int"), ("ct_ftp_cmd", "string"),
    ("ct_srv_src", "int"), ("ct_srv_dst", "int"), ("ct_dst_ltm", "int"), ("ct_src_ltm", "int"),
    ("ct_src_dport_ltm", "int"), ("ct_dst_sport_ltm", "int"), ("ct_dst_src_ltm", "int"),
    ("attack_cat", "string"), ("attack_label", "int"),
)
EXPORT_COLUMNS: tuple[str, ...] = tuple(name for name, _ in EXPORT_FIELDS)

# Endpoint columns that the modelling table leaves out.
ENDPOINT_COLUMNS: tuple[str, ...] = ("srcip", "sport", "dstip", "dsport")

# Text columns that cleaning fills and de-sentinels, in cleaning order.
TEXT_COLUMNS: tuple[str, ...] = ("proto", "state", "service", "attack_cat")

# Cleaned flow table: the key, then the 45 modelling columns in export order.
CLEAN_TYPES: dict[str, str] = {name: kind for name, kind in EXPORT_FIELDS if name not in ENDPOINT_COLUMNS}
CLEAN_TYPES["ct_ftp_cmd"] = "int"
CLEAN_TYPES["attack_label"] = "string"
CLEAN_COLUMNS: tuple[str, ...] = ("flow_id",) + tuple(CLEAN_TYPES)

# Set B: the 40 numeric model columns, in report order.
NUMERIC_MODEL_COLUMNS: tuple[str, ...] = (
    "dur", "sbytes", "dbytes", "sttl", "dttl", "sloss", "dloss", "Sload", "Dload", "Spkts",
    "Dpkts", "swin", "dwin", "stcpb", "dtcpb", "smeansz", "dmeansz", "trans_depth",
    "res_bdy_len", "Sjit", "Djit", "Stime", "Ltime", "Sintpkt", "Dintpkt", "tcprtt", "synack",
    "ackdat", "is_sm_ips_ports", "ct_state_ttl", "ct_flw_http_mthd", "is_ftp_login",
    "ct_ftp_cmd", "ct_srv_src", "ct_srv_dst", "ct_dst_ltm", "ct_src_ltm", "ct_src_dport_ltm",
    "ct_dst_sport_ltm", "ct_dst_src_ltm",
)

# Set M: the 24 features of the attack-category model, in vector order.
CATEGORY_MODEL_COLUMNS: tuple[str, ...] = (
    "sbytes", "dbytes", "dur", "sttl", "dttl", "sloss", "dloss", "Sload", "Dload", "Spkts",
    "Dpkts", "swin", "dwin", "smeansz", "dmeansz", "trans_depth", "res_bdy_len", "Sjit", "Djit",
    "Sintpkt", "Dintpkt", "tcprtt", "synack", "ackdat",
)

# Set Q: the 18 columns searched for frequent values.
FREQUENT_ITEM_COLUMNS: tuple[str, ...] = CATEGORY_MODEL_COLUMNS[:18]

# Set D: the five descriptive columns; set K: the second correlation set.
DESCRIPTIVE_COLUMNS: tuple[str, ...] = ("sbytes", "is_ftp_login", "ct_ftp_cmd", "ct_srv_dst", "dur")
SECOND_CORRELATION_COLUMNS: tuple[str, ...] = ("is_ftp_login", "ct_ftp_cmd", "dwin", "dmeansz", "dur")

# Source/destination pairs compared by covariance, and the TTL pair added for correlation.
COVARIANCE_PAIRS: tuple[tuple[str, str], ...] = (
    ("sbytes", "dbytes"), ("sloss", "dloss"), ("Sload", "Dload"), ("swin", "dwin"),
)
CORRELATION_PAIRS: tuple[tuple[str, str], ...] = COVARIANCE_PAIRS + (("sttl", "dttl"),)

# Categorical inputs of the binary detector (the target attack_cat is never one).
CATEGORICAL_FEATURES: tuple[str, ...] = ("proto", "service")

# The ten canonical attack categories: one normal class and nine attacks.
CATEGORY_NAMES: tuple[str, ...] = (
    "Normal", "Generic", "Exploits", "Fuzzers", "DoS", "Reconnaissance", "Analysis",
    "Backdoors", "Shellcode", "Worms",
)

# Spelling in the capture data that names a canonical category differently.
CATEGORY_ALIASES: dict[str, str] = {"Backdoor": "Backdoors"}

# Seed of the repeatable 70/30 train/test split.
SPLIT_SEED = 2018
TRAIN_SHARE = 0.7


SPARK_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "float": T.FloatType(), "double": T.DoubleType(),
}


def export_schema() -> T.StructType:
    """Struct type of a typed export row, fields in export order."""
    return T.StructType([T.StructField(n, SPARK_TYPES[k], True) for n, k in EXPORT_FIELDS])
