"""The ad log's fixed schema and the names the operators share."""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log fields in file order, with their stored types.
LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"),
    ("density", "string"), ("pw", "int"), ("ph", "int"), ("long", "string"),
    ("lat", "string"), ("provincename", "string"), ("cityname", "string"),
    ("ispid", "int"), ("ispname", "string"), ("networkmannerid", "int"),
    ("networkmannername", "string"), ("iseffective", "int"), ("isbilling", "int"),
    ("adspacetype", "int"), ("adspacetypename", "string"), ("devicetype", "int"),
    ("processnode", "int"), ("apptype", "int"), ("district", "string"),
    ("paymode", "int"), ("isbid", "int"), ("bidprice", "double"),
    ("winprice", "double"), ("iswin", "int"), ("cur", "string"), ("rate", "double"),
    ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"), ("ah", "int"),
    ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lomarkrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

LOG_COLUMNS: list[str] = [name for name, _ in LOG_FIELDS]

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

LOG_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in LOG_FIELDS]
)

# Device-id columns in priority order with the prefix that names their kind.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM"), ("mac", "MC"), ("idfa", "ID"), ("openudid", "OD"), ("androidid", "AN"),
    ("imeimd5", "IM"), ("macmd5", "MC"), ("idfamd5", "ID"), ("openudidmd5", "OD"),
    ("androididmd5", "AN"),
    ("imeisha1", "IM"), ("macsha1", "MC"), ("idfasha1", "ID"), ("openudidsha1", "OD"),
    ("androididsha1", "AN"),
]

# The key given to rows that carry no device id ("other").
NO_ID_KEY = "其他"

TAG_STRUCT = T.StructType(
    [T.StructField("tag", T.StringType(), True), T.StructField("weight", T.LongType(), True)]
)
TAGS_TYPE = T.ArrayType(TAG_STRUCT, True)
TAGS_DDL = "array<struct<tag:string,weight:bigint>>"
