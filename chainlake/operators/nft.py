"""NFT holdings of every wallet: an object snapshot rebuilt from object
changes, display metadata from display events, owners followed through
parent objects, kiosks and owner caps, and per-collection grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions import as_long
from chainlake.functions.movetypes import type_args
from chainlake.operators.dims import first_per_key
from chainlake.registry import KIOSK_OWNER_CAPS
from chainlake.sources.lake_io import materialize

IPFS_GATEWAY = "https://ipfs.io/ipfs/"
KIOSK = "0x2::kiosk::Kiosk"
FIELD = "0x2::dynamic_field::Field<"
#: The field of a kiosk that holds one of its items.
KIOSK_SLOT = f"{FIELD}0x2::dynamic_object_field::Wrapper<0x2::kiosk::Item>"


def object_snapshot(transactions: DataFrame) -> DataFrame:
    """Latest state of every object seen in object changes (highest
    version wins); deleted or wrapped objects drop out.  The owner is the
    address for address-owned objects, else the parent object id."""
    ch = transactions.select(F.explode("objectChanges").alias("o")).select(
        F.col("o.objectId").alias("object_id"), F.col("o.objectType").alias("type"),
        F.col("o.type").alias("change"), as_long("o.version").alias("version"),
        F.get_json_object("o.owner", "$.AddressOwner").alias("address_owner"),
        F.get_json_object("o.owner", "$.ObjectOwner").alias("object_owner"))
    latest = first_per_key(ch.where(F.col("object_id").isNotNull()), ["object_id"],
                           [F.col("version").desc_nulls_last(), "change"])
    return latest.where(~F.col("change").isin("deleted", "wrapped")).select(
        "object_id", "type", "version", F.coalesce("address_owner", "object_owner").alias("owner"),
        F.col("address_owner").isNotNull().alias("owned_by_address"))


def display_fields(events: DataFrame) -> DataFrame:
    """Display metadata per object type from display update events: the
    newest version's 'name' and 'image_url' entries."""
    d = events.where(F.col("event_type").startswith("0x2::display::VersionUpdated<")).select(
        F.get(type_args("event_type"), 0).alias("type"),
        F.get_json_object("parsed_json", "$.version").try_cast("bigint").alias("version"),
        F.from_json(F.get_json_object("parsed_json", "$.fields.contents"),
                    "array<struct<key:string,value:string>>").alias("c"))
    d = d.select("type", "version", F.map_from_entries("c").alias("m"))
    d = first_per_key(d, ["type"], [F.col("version").desc_nulls_last()])
    return d.select("type", F.col("m")["name"].alias("name"), F.col("m")["image_url"].alias("image_url"))


def _is_cap_or_coin(t: F.Column) -> F.Column:
    cond = t.startswith("0x2::coin::Coin<")
    for cap in KIOSK_OWNER_CAPS:
        cond = cond | (t == cap)
    return cond


def kiosk_caps(transactions: DataFrame) -> DataFrame:
    """``kiosk_id, cap_id`` of kiosks created together with their owner cap.

    Object changes do not show which kiosk a cap opens, so only transactions
    that created one of each can tell."""
    def created(condition) -> F.Column:
        made = F.filter("objectChanges", lambda o: (o["type"] == "created") & condition(o["objectType"]))
        return F.array_distinct(F.transform(made, lambda o: o["objectId"]))

    made = transactions.select(created(lambda t: t == KIOSK).alias("kiosks"),
                               created(lambda t: t.isin(*KIOSK_OWNER_CAPS)).alias("caps"))
    pairs = made.where((F.size("kiosks") == 1) & (F.size("caps") == 1)) \
        .select(F.get("kiosks", F.lit(0)).alias("kiosk_id"), F.get("caps", F.lit(0)).alias("cap_id"))
    return first_per_key(pairs, ["kiosk_id"], ["cap_id"])


def ultimate_owners(objects: DataFrame, caps: DataFrame) -> DataFrame:
    """``object_id, type, wallet, kiosk_id, in_slot``: the wallet at the end of every object's chain of owners.

    An object belongs to its parent, and a kiosk to the cap that opens it.  In
    each pass every object jumps to the owner of its present owner, so passes
    grow with the logarithm of the longest chain.  ``kiosk_id`` is the nearest
    kiosk on the way; ``in_slot`` marks the items of a kiosk.  Without a wallet
    are shared objects, those below an unknown parent, and rings of owners."""
    caps = caps.select(F.col("kiosk_id").alias("object_id"), "cap_id")
    parents = objects.select(F.col("object_id").alias("up"), F.col("type").alias("up_type"))
    direct = F.col("owned_by_address")
    links = objects.join(caps, "object_id", "left").select(
        "object_id", "type", F.when(direct, F.col("owner")).alias("wallet"),
        F.when(~direct, F.coalesce("owner", "cap_id")).alias("up")).join(parents, "up", "left").select(
        "object_id", "type", "wallet", "up", F.when(F.col("up_type") == KIOSK, F.col("up")).alias("kiosk_id"),
        F.coalesce(F.col("up_type").startswith(KIOSK_SLOT), F.lit(False)).alias("in_slot"))
    links = materialize(links, "owner_links")
    before, climbing = None, links.where("up is not null").count()
    # Every pass ends at least one chain; when none ends, only rings are left.
    while climbing and climbing != before:
        higher = links.select(F.col("object_id").alias("up"), F.col("wallet").alias("up_wallet"),
                              F.col("up").alias("up_up"), F.col("kiosk_id").alias("up_kiosk"))
        links = materialize(links.join(higher, "up", "left").select(
            "object_id", "type", F.coalesce("wallet", "up_wallet").alias("wallet"), F.col("up_up").alias("up"),
            F.coalesce("kiosk_id", "up_kiosk").alias("kiosk_id"), "in_slot"), "owner_links")
        before, climbing = climbing, links.where("up is not null").count()
    return links.drop("up")


def nft_inventory(objects: DataFrame, displays: DataFrame, caps: DataFrame) -> DataFrame:
    """Every wallet's NFTs: the items of its kiosks, and all other objects it
    holds, itself or inside others, that have an image and are neither coins
    nor caps.  Whether a kiosk item is locked is not known (null)."""
    item = ~_is_cap_or_coin(F.col("type")) & (F.col("type") != KIOSK) & ~F.col("type").startswith(FIELD)
    held = ultimate_owners(objects, caps).where(F.col("wallet").isNotNull() & item)
    return held.join(displays, "type", "left").where(F.col("image_url").isNotNull() | F.col("in_slot")) \
        .select(F.col("wallet").alias("owner"), "object_id", "type", "name", "image_url", "kiosk_id",
                F.when(F.col("kiosk_id").isNull(), False).alias("is_locked"))


def nft_collections(nfts: DataFrame) -> DataFrame:
    """NFTs grouped by owner and type: collection name (text before the
    first '#', untrimmed) and image from the lowest object id, token ids
    from the second '#' part, ipfs:// images through a gateway; price
    fields are placeholders (0)."""
    n = nfts.withColumn("image", F.when(F.col("image_url").startswith("ipfs://"), F.concat(
        F.lit(IPFS_GATEWAY), F.expr("substring(image_url, 8)"))).otherwise(F.col("image_url"))) \
        .withColumn("token_id", F.get(F.split("name", "#"), 1)) \
        .withColumn("collection", F.get(F.split("name", "#"), 0))
    first = F.min_by(F.struct("collection", "image"), F.col("object_id"))
    g = n.groupBy("owner", "type").agg(
        first.alias("f"), F.count(F.lit(1)).alias("n_items"),
        F.sort_array(F.collect_list(F.struct("object_id", "token_id"))).alias("items"))
    return g.select("owner", "type", F.col("f.collection").alias("collection_name"),
                    F.col("f.image").alias("image"), "n_items", "items",
                    F.lit(0.0).alias("floor_price"), F.lit(0.0).alias("value"))
