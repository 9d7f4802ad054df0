"""Subscription service tables as bulk jobs over the API request log.

Each request of the log is authorised by its API key, validated, and applied
to the subscription or event-type table. Requests are applied in arrival
order, but no request loop is needed: for a given key only the first valid
request can change the table, so every outcome follows from one aggregate
("first valid request per key") joined back to the requests.

Shared secrets and API keys never appear in any output of these jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.operators.ordered import carry_last, time_bucket, time_key

TOPIC_PREFIX = "topic://freight-events/"
MSG_NO_CUSTOMER = "Customer Id not found."
MSG_NOT_ADMIN = "API can only be accessed by admins."
MSG_INVALID = "Invalid request"
MSG_SUB_EXISTS = "Subscription already exists"
MSG_NO_TYPE = "EventType does not exists."
MSG_SUB_ADDED = "Subscription successfully added"
MSG_SUB_DELETED = "Subscription successfully deleted"
MSG_SUB_ABSENT = "Subscription does not exist."
MSG_TYPE_EXISTS = "Event type already exists."
MSG_TYPE_CREATED = "Event type created"
OUTCOME_COLUMNS = ["request_id", "customer_id", "http_status", "message"]


# --------------------------------------------------------------------------- request bodies

def body_variant(body: Column) -> Column:
    """The body parsed as JSON when it is one object and nothing else, else null.

    The parser stops after the first value. Read as the elements of an array,
    text after the object makes the array invalid or longer.
    """
    v = F.try_parse_json(F.concat(F.lit("["), body, F.lit("\n]")))
    first, more = F.variant_get(v, "$[0]", "variant"), F.variant_get(v, "$[1]", "variant")
    return F.when(F.schema_of_variant(first).startswith("OBJECT") & more.isNull(), first)


def string_field(v: Column, name: str) -> Column:
    """The string value of a top-level field, else null (absent or not a string)."""
    field = F.variant_get(v, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.variant_get(v, f"$.{name}", "string"))


def is_https_url(url: Column) -> Column:
    """A URL whose scheme is https and which names a host, in any script."""
    return F.coalesce(url.rlike(r"^(?i:https)://([^/?#@]*@)?[^/?#@:\s]"), F.lit(False))


def parsed_requests(requests: DataFrame, method: str, path: str) -> DataFrame:
    """Requests of one route with the typed body fields."""
    r = requests.where((F.col("http_method") == method) & (F.col("resource_path") == path))
    v = body_variant(F.col("body"))
    return r.select("request_id", "received_at", "api_key",
                    v.isNotNull().alias("_is_object"),
                    string_field(v, "EventType").alias("_event_type"),
                    string_field(v, "Endpoint").alias("_endpoint"),
                    string_field(v, "SharedSecret").alias("_secret"),
                    string_field(v, "Preference").alias("_preference"))


def with_customer(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Attach the customer behind each request's API key (exact match)."""
    k = keys.select(F.col("api_key").alias("_key"), F.col("customer_id"))
    return requests.join(k, F.col("api_key") == F.col("_key"), "left").drop("_key")


def _first_per_key(valid: DataFrame, key_cols: list[str]) -> DataFrame:
    """The earliest request (received_at, request_id) of each key."""
    return (valid.groupBy(*key_cols)
            .agg(F.min(F.struct("received_at", "request_id"))["request_id"].alias("_first_id")))


# --------------------------------------------------------------------------- jobs

def apply_subscribe_requests(requests: DataFrame, keys: DataFrame, subs: DataFrame,
                             event_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of ``POST /webhook`` requests and the new subscriptions table."""
    r = with_customer(parsed_requests(requests, "POST", "/webhook"), keys)
    valid = (r["_is_object"] & r["_event_type"].isNotNull() & r["_endpoint"].isNotNull()
             & r["_secret"].isNotNull() & r["_preference"].isin("fullPayload", "Change")
             & is_https_url(r["_endpoint"]))
    r = r.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    existing = subs.select(F.col("customer_id").alias("_sc"), F.col("event_type").alias("_se")).distinct() \
        .withColumn("_exists", F.lit(True))
    types = event_types.select(F.col("event_type").alias("_te")).distinct().withColumn("_type_known", F.lit(True))
    firsts = _first_per_key(r.where(F.col("customer_id").isNotNull() & F.col("_valid")),
                            ["customer_id", "_event_type"]).withColumnsRenamed(
        {"customer_id": "_fc", "_event_type": "_fe"})
    j = (r.join(existing, (F.col("customer_id") == F.col("_sc")) & (F.col("_event_type") == F.col("_se")), "left")
         .join(types, F.col("_event_type") == F.col("_te"), "left")
         .join(firsts, (F.col("customer_id") == F.col("_fc")) & (F.col("_event_type") == F.col("_fe")), "left"))
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    known = F.coalesce(F.col("_type_known"), F.lit(False))
    first = F.col("request_id") == F.col("_first_id")
    status = (F.when(F.col("customer_id").isNull(), F.struct(F.lit(403), F.lit(MSG_NO_CUSTOMER)))
              .when(~F.col("_valid"), F.struct(F.lit(400), F.lit(MSG_INVALID)))
              .when(exists | (known & ~first), F.struct(F.lit(400), F.lit(MSG_SUB_EXISTS)))
              .when(~known, F.struct(F.lit(400), F.lit(MSG_NO_TYPE)))
              .otherwise(F.struct(F.lit(200), F.lit(MSG_SUB_ADDED))))
    j = j.withColumn("_o", status)
    outcomes = j.select("request_id", "customer_id", F.col("_o.col1").cast("int").alias("http_status"),
                        F.col("_o.col2").alias("message"))
    inserted = j.where(F.col("_o.col1") == 200).select(
        "customer_id", F.col("_event_type").alias("event_type"), F.col("_preference").alias("preference"),
        F.col("_endpoint").alias("endpoint"), F.col("_secret").alias("shared_secret"),
        F.concat(F.lit("sub-"), F.sha2(F.col("request_id").cast("string"), 256))
        .alias("subscription_ref"))
    return outcomes, subs.unionByName(inserted, allowMissingColumns=True)


def apply_unsubscribe_requests(requests: DataFrame, keys: DataFrame,
                               subs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of ``DELETE /webhook`` requests and the table without deleted rows.

    The endpoint is validated but never compared with the stored one.
    """
    r = with_customer(parsed_requests(requests, "DELETE", "/webhook"), keys)
    valid = r["_is_object"] & r["_event_type"].isNotNull() & r["_endpoint"].isNotNull() & is_https_url(r["_endpoint"])
    r = r.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    existing = subs.select(F.col("customer_id").alias("_sc"), F.col("event_type").alias("_se")).distinct() \
        .withColumn("_exists", F.lit(True))
    firsts = _first_per_key(r.where(F.col("customer_id").isNotNull() & F.col("_valid")),
                            ["customer_id", "_event_type"]).withColumnsRenamed(
        {"customer_id": "_fc", "_event_type": "_fe"})
    j = (r.join(existing, (F.col("customer_id") == F.col("_sc")) & (F.col("_event_type") == F.col("_se")), "left")
         .join(firsts, (F.col("customer_id") == F.col("_fc")) & (F.col("_event_type") == F.col("_fe")), "left"))
    deleted = F.coalesce(F.col("_exists"), F.lit(False)) & (F.col("request_id") == F.col("_first_id"))
    status = (F.when(F.col("customer_id").isNull(), F.struct(F.lit(403), F.lit(MSG_NO_CUSTOMER)))
              .when(~F.col("_valid"), F.struct(F.lit(400), F.lit(MSG_INVALID)))
              .when(deleted, F.struct(F.lit(200), F.lit(MSG_SUB_DELETED)))
              .otherwise(F.struct(F.lit(404), F.lit(MSG_SUB_ABSENT))))
    j = j.withColumn("_o", status)
    outcomes = j.select("request_id", "customer_id", F.col("_o.col1").cast("int").alias("http_status"),
                        F.col("_o.col2").alias("message"))
    gone = j.where(F.col("_o.col1") == 200).select(F.col("customer_id").alias("_dc"),
                                                    F.col("_event_type").alias("_de"))
    remaining = subs.join(gone, (F.col("customer_id") == F.col("_dc")) & (F.col("event_type") == F.col("_de")),
                          "left_anti")
    return outcomes, remaining


def apply_event_type_requests(requests: DataFrame, keys: DataFrame,
                              event_types: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Outcomes of ``POST /events`` (admins only) and the new event-type registry."""
    r = with_customer(parsed_requests(requests, "POST", "/events"), keys)
    r = r.withColumn("_valid", F.coalesce(r["_is_object"] & r["_event_type"].isNotNull(), F.lit(False)))
    existing = event_types.select(F.col("event_type").alias("_te")).distinct().withColumn("_exists", F.lit(True))
    firsts = _first_per_key(r.where((F.col("customer_id") == "admin") & F.col("_valid")), ["_event_type"]) \
        .withColumnRenamed("_event_type", "_fe")
    j = (r.join(existing, F.col("_event_type") == F.col("_te"), "left")
         .join(firsts, F.col("_event_type") == F.col("_fe"), "left"))
    created = ~F.coalesce(F.col("_exists"), F.lit(False)) & (F.col("request_id") == F.col("_first_id"))
    status = (F.when(F.col("customer_id").isNull(), F.struct(F.lit(403), F.lit(MSG_NO_CUSTOMER)))
              .when(F.col("customer_id") != "admin", F.struct(F.lit(403), F.lit(MSG_NOT_ADMIN)))
              .when(~F.col("_valid"), F.struct(F.lit(400), F.lit(MSG_INVALID)))
              .when(created, F.struct(F.lit(200), F.lit(MSG_TYPE_CREATED)))
              .otherwise(F.struct(F.lit(409), F.lit(MSG_TYPE_EXISTS))))
    j = j.withColumn("_o", status)
    outcomes = j.select("request_id", F.col("_event_type").alias("event_type"),
                        F.col("_o.col1").cast("int").alias("http_status"), F.col("_o.col2").alias("message"))
    et = F.col("_event_type")
    added = j.where(F.col("_o.col1") == 200).select(
        et.alias("event_type"),
        F.concat(F.lit(TOPIC_PREFIX), et, F.lit("_change")).alias("event_topic_ref"),
        F.concat(et, F.lit("_change")).alias("event_topic_name"),
        F.concat(F.lit(TOPIC_PREFIX), et, F.lit("_fullPayload")).alias("full_topic_ref"),
        F.concat(et, F.lit("_fullPayload")).alias("full_topic_name"))
    return outcomes, event_types.unionByName(added, allowMissingColumns=True)


def replay_requests(requests: DataFrame, keys: DataFrame, subs: DataFrame,
                    event_types: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All routes of the log as one history: outcomes, and the subscriptions and event types after the last request.

    A subscription needs its event type to be registered by then, and can be made again once deleted. What a
    request meets follows from the last one before it that could change its customer's subscription to the type:
    after a subscribe request it exists, whether or not that one was the first; after a delete request it doesn't.
    The subscriptions table gains ``request_id``, null for rows kept from the start.
    """
    created, registry = apply_event_type_requests(requests, keys, event_types)
    when = F.struct("received_at", "request_id")
    since = requests.select("request_id", when.alias("_since")).join(
        created.where("http_status = 200").select("request_id", "event_type"), "request_id").drop("request_id")
    since = since.unionByName(event_types.select("event_type", F.lit(None).cast(since.schema["_since"].dataType).alias("_since")))
    asked = parsed_requests(requests, "POST", "/webhook").withColumn("_adds", F.lit(True)).unionByName(
        parsed_requests(requests, "DELETE", "/webhook").withColumn("_adds", F.lit(False)))
    complete = F.col("_secret").isNotNull() & F.col("_preference").isin("fullPayload", "Change")
    valid = F.col("_event_type").isNotNull() & is_https_url(F.col("_endpoint")) & (~F.col("_adds") | F.coalesce(complete, F.lit(False)))
    asked = with_customer(asked, keys).withColumn("_valid", F.col("customer_id").isNotNull() & valid)
    asked = (asked.join(since.withColumnRenamed("event_type", "_type"), F.col("_event_type") == F.col("_type"), "left")
             .withColumn("_known", F.col("_type").isNotNull() & (F.col("_since").isNull() | (F.col("_since") < when))))
    start = subs.select("customer_id", F.col("event_type").alias("_event_type"), F.col("preference").alias("_preference"),
                        F.col("endpoint").alias("_endpoint"), F.col("shared_secret").alias("_secret"), "subscription_ref",
                        F.lit(True).alias("_adds"), F.lit(True).alias("_valid"), F.lit(True).alias("_known"))
    log = asked.drop("api_key", "_is_object", "_type", "_since").unionByName(start, allowMissingColumns=True)
    log = log.withColumns({"_day": time_bucket(F.col("received_at")), "_id": F.coalesce("request_id", F.lit(-1)),
                           "_at": time_key(F.col("received_at"))})
    effect = F.when(F.col("_valid") & (F.col("_known") | ~F.col("_adds")), F.col("_adds"))
    log = carry_last(log, ["customer_id", "_event_type"], "_day", [F.col("_at"), F.col("_id")], effect, "_exists", include_current=False)
    exists = F.coalesce("_exists", F.lit(False))

    def answer(status: int, message: str) -> Column:
        return F.struct(F.lit(status).alias("http_status"), F.lit(message).alias("message"))

    log = log.withColumn("_answer", F.when(F.col("customer_id").isNull(), answer(403, MSG_NO_CUSTOMER))
                         .when(~F.col("_valid"), answer(400, MSG_INVALID))
                         .when(F.col("_adds") & exists, answer(400, MSG_SUB_EXISTS))
                         .when(F.col("_adds") & ~F.col("_known"), answer(400, MSG_NO_TYPE))
                         .when(F.col("_adds"), answer(200, MSG_SUB_ADDED))
                         .when(exists, answer(200, MSG_SUB_DELETED)).otherwise(answer(404, MSG_SUB_ABSENT)))
    outcomes = log.where("request_id is not null").select("request_id", "customer_id", "_answer.*")
    others = with_customer(requests.select("request_id", "api_key"), keys).join(created, "request_id")
    outcomes = outcomes.unionByName(others.select("request_id", "customer_id", "http_status", "message"))
    ref = F.coalesce("subscription_ref", F.concat(F.lit("sub-"), F.sha2(F.col("request_id").cast("string"), 256)))
    table = (log.where("_answer.http_status = 200").groupBy("customer_id", F.col("_event_type").alias("event_type"))
             .agg(F.max_by(F.struct("_adds", F.col("_preference").alias("preference"), F.col("_endpoint").alias("endpoint"),
                                    F.col("_secret").alias("shared_secret"), ref.alias("subscription_ref"), "request_id"),
                           F.struct("_at", "_id")).alias("_last"))
             .where("_last._adds").select("customer_id", "event_type", "_last.*").drop("_adds"))
    return outcomes, table, registry


def subscriptions_in_force(subs: DataFrame, event_types: DataFrame) -> DataFrame:
    """Every subscription with the topic it listens to, without its secret."""
    topics = event_types.select(F.col("event_type").alias("_type"), "full_topic_name", "event_topic_name")
    topic = F.when(F.col("preference") == "fullPayload", F.col("full_topic_name")).otherwise(F.col("event_topic_name"))
    return subs.join(topics, F.col("event_type") == F.col("_type"), "left").select(
        "customer_id", "event_type", "preference", "endpoint", topic.alias("topic_name"), "request_id")


def audit_requests(requests: DataFrame, keys: DataFrame) -> DataFrame:
    """Customer behind every request's key and the gateway's Allow or Deny."""
    r = with_customer(requests.select("request_id", "api_key", "http_method", "resource_path"), keys)
    no_key = F.col("api_key").isNull() | (F.col("api_key") == "") | F.col("customer_id").isNull()
    admin_only = (F.col("http_method") == "POST") & (F.col("resource_path") == "/events")
    not_admin = ~F.col("customer_id").eqNullSafe("admin")
    reason = F.when(no_key, F.lit(MSG_NO_CUSTOMER)).when(admin_only & not_admin, F.lit(MSG_NOT_ADMIN))
    return r.select("request_id", "customer_id",
                    F.when(reason.isNull(), F.lit("Allow")).otherwise(F.lit("Deny")).alias("decision"),
                    reason.alias("reason"))


def list_event_types(event_types: DataFrame) -> DataFrame:
    """Every registered event type (the whole registry)."""
    return event_types.select("event_type")


def subscription_coverage(customers: DataFrame, event_types: DataFrame, subs: DataFrame) -> DataFrame:
    """Every customer against every event type, with its subscription preference.

    The registry's types are expanded on each customer row.
    """
    types = event_types.agg(F.collect_list("event_type")).scalar()
    ids = customers.select(F.col("id").alias("customer_id")).distinct()
    grid = ids.select("customer_id", F.explode(types).alias("event_type"))
    pref = (subs.groupBy(F.col("customer_id").alias("_c"), F.col("event_type").alias("_e"))
            .agg(F.min("preference").alias("preference")))
    out = grid.join(pref, (F.col("customer_id") == F.col("_c")) & (F.col("event_type") == F.col("_e")), "left")
    return out.select("customer_id", "event_type", "preference",
                      F.col("preference").isNotNull().alias("subscribed"))


def orphan_subscriptions(subs: DataFrame, customers: DataFrame, event_types: DataFrame,
                         keys: DataFrame) -> DataFrame:
    """Subscriptions of unknown customers or types, and key holders without any subscription."""
    ids = customers.select(F.col("id").alias("_id")).distinct()
    types = event_types.select(F.col("event_type").alias("_t")).distinct()
    unknown_c = (subs.join(ids, F.col("customer_id") == F.col("_id"), "left_anti")
                 .select(F.lit("unknown_customer").alias("finding"), "customer_id", "event_type"))
    unknown_t = (subs.join(types, F.col("event_type") == F.col("_t"), "left_anti")
                 .select(F.lit("unknown_type").alias("finding"), "customer_id", "event_type"))
    holders = keys.where(~F.col("customer_id").eqNullSafe("admin")).select("customer_id").distinct()
    subscribed = subs.select(F.col("customer_id").alias("_sc")).distinct()
    lonely = (holders.join(subscribed, F.col("customer_id") == F.col("_sc"), "left_anti")
              .select(F.lit("unsubscribed_key_holder").alias("finding"), "customer_id",
                      F.lit(None).cast("string").alias("event_type")))
    return unknown_c.unionByName(unknown_t).unionByName(lonely)


def customer_set_compare(customers: DataFrame, keys: DataFrame, subs: DataFrame) -> DataFrame:
    """Membership of every customer id in the map, the key table and the subscriptions.

    One union and one aggregate: each side contributes (id, flag) rows that
    are combined map-side before the shuffle.
    """
    m = customers.select(F.col("id").alias("customer_id"), F.lit(1).alias("_m"), F.lit(0).alias("_k"),
                         F.lit(0).alias("_s"))
    k = keys.select("customer_id", F.lit(0).alias("_m"), F.lit(1).alias("_k"), F.lit(0).alias("_s"))
    s = subs.select("customer_id", F.lit(0).alias("_m"), F.lit(0).alias("_k"), F.lit(1).alias("_s"))
    u = m.unionByName(k).unionByName(s).where(F.col("customer_id").isNotNull())
    return u.groupBy("customer_id").agg(
        (F.max("_m") == 1).alias("in_map"), (F.max("_k") == 1).alias("in_keys"), (F.max("_s") == 1).alias("in_subs"))
