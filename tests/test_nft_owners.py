"""Owners of nested objects equal a plain walk up their parents."""

import json
import random

from chainlake.operators import nft

OBJECTS = "object_id string, type string, version long, owner string, owned_by_address boolean"
CAP = "0x2::kiosk::KioskOwnerCap"
ITEM = "0xa::art::Piece"


def walk(start, objects, caps):
    """(wallet, nearest kiosk) by following one parent after the other."""
    at, kiosk, seen = start, None, set()
    while at in objects and at not in seen:
        seen.add(at)
        kind, owner, direct = objects[at]
        if kind == nft.KIOSK and at != start:
            kiosk = kiosk or at
        if direct:
            return owner, kiosk
        at = owner or caps.get(at)
    return None, kiosk


def test_owners_of_nested_objects(spark):
    rng = random.Random(3)
    # Made-up objects: wallets hold some, others lie in earlier objects, kiosks are shared.
    objects, caps = {}, {}
    for i in range(300):
        name = f"o{i:03}"
        if i % 7 == 3:
            objects[name] = (nft.KIOSK, None, False)
            objects[f"cap{i}"] = (CAP, f"w{i % 5}", True) if i % 2 else (CAP, f"o{i - 1:03}", False)
            caps[name] = f"cap{i}"
        elif i % 11 == 0:
            objects[name] = (ITEM, f"w{i % 5}", True)
        else:
            objects[name] = (ITEM, f"o{rng.randrange(max(0, i - 4), i):03}", False)
    objects |= {"ring1": (ITEM, "ring2", False), "ring2": (ITEM, "ring1", False), "tail": (ITEM, "ring1", False),
                "lost": (ITEM, "nowhere", False), "shared": (ITEM, None, False)}
    frame = spark.createDataFrame([(k, t, 1, o, d) for k, (t, o, d) in objects.items()], OBJECTS)
    links = spark.createDataFrame(list(caps.items()), "kiosk_id string, cap_id string")
    got = {r.object_id: (r.wallet, r.kiosk_id) for r in nft.ultimate_owners(frame, links).collect()}
    want = {name: walk(name, objects, caps) for name in objects}
    assert set(got) == set(want)
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in want.items()}
    assert {k: v for k, v in got.items() if v[0]} == {k: v for k, v in want.items() if v[0]}
    assert sum(1 for wallet, kiosk in want.values() if wallet and kiosk) > 20


def test_inventory_from_transactions(spark):
    """Made-up changes: a wallet opens a kiosk, places an item, and keeps another outside."""
    def change(kind, object_id, object_type, owner, version="1"):
        return {"type": kind, "objectId": object_id, "objectType": object_type, "owner": json.dumps(owner), "version": version}

    wallet = {"AddressOwner": "w"}
    rows = [
        ([change("created", "k", nft.KIOSK, {"Shared": {}}), change("created", "cap", CAP, wallet)],),
        ([change("created", "slot", nft.KIOSK_SLOT + ", 0x2::object::ID>", {"ObjectOwner": "k"}),
          change("mutated", "art", ITEM, {"ObjectOwner": "slot"}, "2")],),
        ([change("created", "art", ITEM, wallet), change("created", "pic", "0xa::art::Shown", wallet),
          change("created", "plain", ITEM, wallet), change("deleted", "gone", "0xa::art::Shown", wallet)],)]
    transactions = spark.createDataFrame(
        rows, "objectChanges array<struct<type string, objectId string, objectType string, owner string, version string>>")
    displays = spark.createDataFrame([("0xa::art::Shown", "Shown", "ipfs://x")], "type string, name string, image_url string")
    out = nft.nft_inventory(nft.object_snapshot(transactions), displays, nft.kiosk_caps(transactions)).collect()
    assert sorted((r.owner, r.object_id, r.kiosk_id, r.image_url, r.is_locked) for r in out) == [
        ("w", "art", "k", None, None), ("w", "pic", None, "ipfs://x", False)]
