"""Declared schemas of every input and output.

Nothing is inferred: inputs are read with these schemas, and outputs are cast
to them, because column names, order and types are the interface of the
published streams.  (The misspellings ``assetsViedoJSON`` and
``goodsSerachKeywords`` are part of that interface.)
"""

from __future__ import annotations

# ---------------------------------------------------------------- inputs

CHANGE_ROWS = (
    "logfileName STRING, logfileOffset BIGINT, executeTime BIGINT, schemaName STRING, "
    "tableName STRING, eventType STRING, columns MAP<STRING,STRING>, rowIndex INT"
)
BINLOG_ENTRIES = (
    "entryType STRING, logfileName STRING, logfileOffset BIGINT, executeTime BIGINT, "
    "schemaName STRING, tableName STRING, eventType STRING, "
    "rows ARRAY<STRUCT<before: ARRAY<STRUCT<name: STRING, value: STRING>>, "
    "after: ARRAY<STRUCT<name: STRING, value: STRING>>>>"
)
# Entries as a capture tool delivered them, some damaged, under a delivery number of their own.
CAPTURE_LOG = "captureId BIGINT, " + BINLOG_ENTRIES
TOPIC = "topic_offset BIGINT, produced_at TIMESTAMP, value STRING"
GOODS_SNAPSHOT = (
    "goodsId BIGINT, goodsSn STRING, goodsName STRING, shopId BIGINT, goodsCatId INT, "
    "shopPrice DOUBLE, goodsStatus INT, dataFlag INT, modifyTime TIMESTAMP"
)
SHOP_SNAPSHOT = (
    "shopId BIGINT, shopSn STRING, userId BIGINT, areaId BIGINT, shopName STRING, "
    "shopCompany STRING, shopkeeper STRING, telephone STRING, isSelf INT, dataFlag INT, "
    "createTime TIMESTAMP"
)
SHOP_CAT_SNAPSHOT = (
    "catId BIGINT, shopId BIGINT, parentId BIGINT, catName STRING, catSort INT, isShow INT, dataFlag INT"
)
GOODS_CAT_SNAPSHOT = (
    "catId BIGINT, parentId BIGINT, catName STRING, cat_level INT, isShow INT, catSort INT, dataFlag INT"
)
ORG_SNAPSHOT = (
    "orgId BIGINT, parentId BIGINT, orgName STRING, orgLevel INT, isDelete INT, createTime TIMESTAMP"
)
IP_RANGES = "beginIp BIGINT, endIp BIGINT, country STRING, area STRING"

INPUTS = {
    "change_rows": CHANGE_ROWS,
    "binlog_entries": BINLOG_ENTRIES,
    "capture_log": CAPTURE_LOG,
    "cart_messages": TOPIC,
    "review_messages": TOPIC,
    "access_log": TOPIC,
    "goods_snapshot": GOODS_SNAPSHOT,
    "shop_snapshot": SHOP_SNAPSHOT,
    "shop_cat_snapshot": SHOP_CAT_SNAPSHOT,
    "goods_cat_snapshot": GOODS_CAT_SNAPSHOT,
    "org_snapshot": ORG_SNAPSHOT,
    "ip_ranges": IP_RANGES,
    "ip_ranges_layered": IP_RANGES,
}

# ---------------------------------------------------------------- records

# The 51 columns of an order, in output order, as (name, type).
ORDER_FIELDS = [
    ("orderId", "bigint"), ("orderNo", "string"), ("userId", "bigint"), ("orderStatus", "int"),
    ("goodsMoney", "double"), ("deliverType", "int"), ("deliverMoney", "double"),
    ("totalMoney", "double"), ("realTotalMoney", "double"), ("payType", "int"), ("isPay", "int"),
    ("areaId", "int"), ("areaIdPath", "string"), ("userName", "string"), ("userAddress", "string"),
    ("userPhone", "string"), ("orderScore", "int"), ("isInvoice", "int"), ("invoiceClient", "string"),
    ("orderRemarks", "string"), ("orderSrc", "int"), ("needPay", "double"), ("payRand", "int"),
    ("orderType", "int"), ("isRefund", "int"), ("isAppraise", "int"), ("cancelReason", "int"),
    ("rejectReason", "int"), ("rejectOtherReason", "string"), ("isClosed", "int"),
    ("goodsSearchKeys", "string"), ("orderunique", "string"), ("receiveTime", "string"),
    ("deliveryTime", "string"), ("tradeNo", "string"), ("dataFlag", "int"), ("createTime", "string"),
    ("settlementId", "int"), ("commissionFee", "double"), ("scoreMoney", "double"), ("useScore", "int"),
    ("orderCode", "string"), ("extraJson", "string"), ("orderCodeTargetId", "int"),
    ("noticeDeliver", "int"), ("invoiceJson", "string"), ("lockCashMoney", "double"),
    ("payTime", "string"), ("isBatch", "int"), ("totalPayFee", "int"), ("isFromCart", "int"),
]

# Order-line fields taken from an order_goods image.
ORDER_LINE_FIELDS = [
    ("ogId", "bigint"), ("orderId", "bigint"), ("goodsId", "bigint"), ("goodsNum", "bigint"),
    ("goodsPrice", "double"), ("goodsName", "string"),
]

# The 38 keys taken from a goods image, in output order; only goodsId is a number.
GOODS_IMAGE_KEYS = [
    "goodsId", "goodsSn", "productNo", "goodsName", "goodsImg", "shopId", "goodsType", "marketPrice",
    "shopPrice", "warnStock", "goodsStock", "goodsUnit", "goodsTips", "isSale", "isBest", "isHot",
    "isNew", "isRecom", "goodsCatIdPath", "brandId", "goodsDesc", "goodsStatus", "saleNum",
    "saleTime", "visitNum", "appraiseNum", "isSpec", "gallery", "goodsSeoKeywords", "illegalRemarks",
    "dataFlag", "createTime", "isFreeShipping", "goodsSerachKeywords", "modifyTime", "goodsCatId",
    "shopCatId2", "shopCatId1",
]

# Typed dimension records cast from change images, per dimension table.
DIMENSION_FIELDS = {
    "goods": [("goodsId", "bigint"), ("goodsName", "string"), ("shopId", "bigint"),
              ("goodsCatId", "int"), ("shopPrice", "double")],
    "shops": [("shopId", "bigint"), ("areaId", "bigint"), ("shopName", "string"),
              ("shopCompany", "string")],
    "goods_cats": [("catId", "bigint"), ("parentId", "bigint"), ("catName", "string"),
                   ("cat_level", "string")],
    "org": [("orgId", "bigint"), ("parentId", "bigint"), ("orgName", "string"),
            ("orgLevel", "string")],
    "shop_cats": [("catId", "bigint"), ("parentId", "bigint"), ("catName", "string"),
                  ("catSort", "string")],
}
DIMENSIONS = list(DIMENSION_FIELDS)

# ---------------------------------------------------------------- outputs

ORDER_DETAIL_COLUMNS = [
    "ogId", "orderId", "goodsId", "goodsNum", "goodsPrice", "goodsName", "shopId",
    "goodsThirdCatId", "goodsThirdCatName", "goodsSecondCatId", "goodsSecondCatName",
    "goodsFirstCatId", "goodsFirstCatName", "areaId", "shopName", "shopCompany",
    "cityId", "cityName", "regionId", "regionName",
]

GOODS_WIDE_COLUMNS = [
    "goodsId", "goodsSn", "productNo", "goodsName", "goodsImg", "shopId", "shopName", "goodsType",
    "marketPrice", "shopPrice", "warnStock", "goodsStock", "goodsUnit", "goodsTips", "isSale",
    "isBest", "isHot", "isNew", "isRecom", "goodsCatIdPath", "goodsThirdCatId", "goodsThirdCatName",
    "goodsSecondCatId", "goodsSecondCatName", "goodsFirstCatId", "goodsFirstCatName", "shopCatId1",
    "shopCatName1", "shopCatId2", "shopCatName2", "brandId", "goodsDesc", "goodsStatus", "saleNum",
    "saleTime", "visitNum", "appraiseNum", "isSpec", "gallery", "goodsSeoKeywords", "illegalRemarks",
    "dataFlag", "createTime", "isFreeShipping", "goodsSerachKeywords", "modifyTime", "cityId",
    "cityName", "regionId", "regionName",
]

CART_WIDE_COLUMNS = [
    "goodsId", "userId", "count", "guid", "addTime", "ip", "goodsPrice", "goodsName", "goodsCat3",
    "goodsCat2", "goodsCat1", "shopId", "shopName", "shopProvinceId", "shopProvinceName",
    "shopCityId", "shopCityName", "clientProvince", "clientCity",
]

COMMENTS_WIDE_COLUMNS = [
    "userId", "userName", "orderGoodsId", "starScore", "comments", "assetsViedoJSON", "createTime",
    "goodsId", "goodsName", "shopId",
]

CLICK_FIELDS = [
    "connectionClientUser", "connectionClientHost", "requestTime", "method", "resolution",
    "requestProtocol", "requestStatus", "responseBodyBytes", "referer", "userAgent", "refererDomain",
]
CLICK_WIDE_FIELDS = [
    "uid", "ip", "requestTime", "requestMethod", "requestUrl", "requestProtocol", "responseStatus",
    "responseBodyBytes", "referrer", "userAgent", "referDomain",
]
CLICK_WIDE_COLUMNS = CLICK_WIDE_FIELDS + ["province", "city", "timestamp"]

# One layout for all five dimensions in the dimension store.
DIMENSION_STORE = (
    "dimension STRING, id BIGINT, parentId BIGINT, name STRING, shopId BIGINT, goodsCatId INT, "
    "shopPrice DOUBLE, areaId BIGINT, shopCompany STRING, level STRING"
)
DIMENSION_STORE_COLUMNS = [
    "dimension", "id", "parentId", "name", "shopId", "goodsCatId", "shopPrice", "areaId",
    "shopCompany", "level",
]

POSITION_COLUMNS = ["eventType", "logfileName", "logfileOffset", "rowIndex"]

REJECTS = "source STRING, ref STRING, reason STRING"

