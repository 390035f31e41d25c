"""The policy register equals a replay of all writes one by one. The writes are made up for the tests."""

import datetime as dt
import json
import random

from builders import T0, tables

from clinicflow.operators.policies import NEW_COVERAGE, policy_register

TODAY = T0.date()


def write(seq, op, id, **image):
    return {"seq": seq, "op": op, "at": T0, "table_name": "patient_insurance", "record_id": id,
            "new_values": json.dumps(image, default=str) if image else None}


def policy(id, patient_id, provider_id, number, expires=dt.date(2027, 1, 1)):
    return {"id": id, "patient_id": patient_id, "provider_id": provider_id, "provider_name": "P", "policy_number": number,
            "coverage_details": "{}", "expiration_date": expires, "is_active": True, "created_at": T0}


def one_by_one(stored, writes):
    inserted = {w["record_id"] for w in writes if w["op"] == "INSERT"}
    now = {p["id"]: [p["patient_id"], p["provider_id"], p["policy_number"], p["coverage_details"], p["expiration_date"], True]
           for p in stored if p["id"] not in inserted}
    for w in sorted({w["seq"]: w for w in writes}.values(), key=lambda w: w["seq"]):
        id, image = w["record_id"], json.loads(w["new_values"] or "{}")
        expires = image.get("expiration_date") and dt.date.fromisoformat(image["expiration_date"])
        if (w["op"] == "INSERT") == (id in now):
            continue
        if w["op"] == "DELETE":
            now[id] = [*now[id][:5], False]
            continue
        if w["op"] == "INSERT":
            new = [image.get("patient_id"), image.get("provider_id"), image.get("policy_number"), NEW_COVERAGE, expires, True]
        else:
            old = now[id]
            new = [old[0], image.get("provider_id") or old[1], image.get("policy_number") or old[2], old[3], expires or old[4], old[5]]
        taken = any(other[:3] == new[:3] for i, other in now.items() if i != id)
        if None not in new and new[4] >= TODAY and not taken:
            now[id] = new
    return {i: tuple(v) for i, v in now.items()}


def register(spark, stored, writes):
    made = policy_register(tables(spark, patient_insurance=stored, row_changes=writes), T0)
    rows = made["register"].collect()
    assert len({r.id for r in rows}) == len(rows)
    return {r.id: (r.patient_id, r.provider_id, r.policy_number, r.coverage_details, r.expiration_date, r.is_active)
            for r in rows}, {r.seq: r.reason for r in made["refused"].collect()}


def test_each_write_sees_the_ones_before(spark):
    stored = [policy(1, 7, 1, "A"), policy(2, 7, 1, "B"), policy(9, 8, 1, "A")]
    later = dt.date(2027, 5, 1)
    writes = [write(1, "INSERT", 3, patient_id=7, provider_id=1, policy_number="A", expiration_date=later),  # taken by 1
              write(2, "UPDATE", 1, policy_number="C"),                                                      # frees A
              write(3, "INSERT", 3, patient_id=7, provider_id=1, policy_number="A", expiration_date=later),
              write(4, "UPDATE", 2, expiration_date=dt.date(2020, 1, 1)), write(5, "DELETE", 2), write(6, "DELETE", 77),
              write(7, "INSERT", 4, patient_id=7), write(8, "INSERT", 3, patient_id=1)]
    got, refused = register(spark, stored, writes + writes[:2])
    assert got == one_by_one(stored, writes)
    assert got[3][2] == "A" and got[1][2] == "C" and got[2][5] is False
    assert refused == {1: "duplicate policy", 4: "policy expired", 6: "policy not found", 7: "missing field", 8: "policy exists"}


def test_random_writes_of_few_and_busy_patients(spark):
    rng = random.Random(4)
    stored = [policy(i, rng.choice([1, 1, 1, rng.randint(2, 40)]), rng.randint(1, 2), f"N{i}") for i in range(1, 150)]
    writes = []
    for seq in range(1, 900):
        image = {"patient_id": rng.choice([1, 1, rng.randint(2, 40)]), "provider_id": rng.randint(1, 2),
                 "policy_number": f"N{rng.randint(1, 220)}", "expiration_date": dt.date(rng.choice([2020, 2027, 2028]), 1, 1)}
        keep = {k: v for k, v in image.items() if rng.random() < 0.85}
        writes.append(write(seq, rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"]), rng.randint(1, 260), **keep))
    rng.shuffle(writes)
    assert register(spark, stored, writes)[0] == one_by_one(stored, writes)
    assert register(spark, stored, [])[0] == one_by_one(stored, [])
