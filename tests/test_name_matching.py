import json

from reelwright.plans.companies import unify_company_names
from reelwright.plans.synonyms import suggest_field_synonyms
from tests.support.compare import assert_same_rows
from tests.support.odd_rows import film, page
from tests.support.tables import write_dataset


def test_company_names_use_strictest_matching_rule(spark, tmp_path):
    companies = [
        (1, "Oak & Élm Studio"),
        (2, "Harbour Films"),
        *[(3, "Harbour Media")] * 2,
        (4, "O'Day"),
    ]
    records = [
        {
            "row_pos": i,
            **film(i, production_companies=repr([{"name": name, "id": company_id}])),
        }
        for i, (company_id, name) in enumerate(companies)
    ]
    expected = [
        ("OAK and Elm studio[1]", 1, "name", 1, 1.0),
        ("Harbour Films", 2, "name", 1, 1.0),
        ("Harbour Pictures, Ltd.", 3, "core", 2, 0.5),
        ("Oak & Elms Co.", 1, "typo", 1, 144 / 208),
        ("O'Day Inc.", 4, "core", 1, 1.0),
        ("O'Dax", 4, "typo", 1, 25 / 89),
        ("?", None, None, None, None),
    ]
    infobox = page(1, Distributor=[name for name, *_ in expected] + ["", None])
    dataset = write_dataset(
        tmp_path, infoboxes=[(0, json.dumps(infobox))], film_metadata=records
    )
    actual_df = unify_company_names(spark, dataset.path)
    assert_same_rows(
        actual_df.select(
            "page_name", "company_id", "matched_by", "n_candidates", "confidence"
        ),
        expected,
    )


def test_suggests_synonyms_but_not_fields_that_only_share_values(spark, tmp_path):
    def make_record(i):
        is_variant = i % 5 == 0
        return {
            "Runtime" if is_variant else "Running time": f"{80 + i} minutes",
            "Country of origin" if is_variant else "Country": ["Atlantis", "Mu"][i % 2],
            "Premiere" if is_variant else "Released": f"May 10, {1950 + i}",
            "Cast": ["Ann Ode", "Bo Lid"],
            "Voice": "Ann Ode" if i % 2 else None,
        }

    dataset = write_dataset(
        tmp_path, infoboxes=[(i, json.dumps(make_record(i))) for i in range(50)]
    )
    assert_same_rows(
        suggest_field_synonyms(spark, dataset.path).select(
            "field", "suggested_field", "already_merged"
        ),
        [
            ("Runtime", "Running time", False),
            ("Country of origin", "Country", True),
            ("Premiere", "Released", False),
        ],
    )


def test_synonyms_match_when_third_field_dominates_their_blocking_keys(spark, tmp_path):
    def make_record(i):
        field_name = "Story writers" if i % 5 == 0 else "Story writer"
        return {
            "Story writer notes": f"Person {'ABC'[i % 3]}",
            field_name: f"Person {'ABC'[i % 3]}",
        }

    notes_only_records = [
        {"Story writer notes": f"Person {'ABC'[i % 3]}"} for i in range(50)
    ]
    dataset = write_dataset(
        tmp_path,
        infoboxes=enumerate(
            map(json.dumps, [*map(make_record, range(50)), *notes_only_records])
        ),
    )
    actual_df = suggest_field_synonyms(spark, dataset.path).filter(
        "field = 'Story writers'"
    )
    assert_same_rows(actual_df.select("suggested_field"), [("Story writer",)])


def test_synonyms_match_when_many_more_frequent_fields_share_their_top_value(
    spark, tmp_path
):
    frequent_fields = {f"Flag {i}": "yes" for i in range(40)}
    records = [
        frequent_fields | {"Gemre" if i % 5 == 0 else "Genre": "yes"} for i in range(50)
    ]
    dataset = write_dataset(tmp_path, infoboxes=enumerate(map(json.dumps, records)))
    actual_df = suggest_field_synonyms(spark, dataset.path).filter("field = 'Gemre'")
    assert_same_rows(actual_df.select("suggested_field"), [("Genre",)])
