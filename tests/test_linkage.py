from placetally.linkage.duplicates import duplicate_registrations
from placetally.linkage.homes import place_from_housemates, shared_home_networks
from tests import brute_force
from tests.support import (
    address,
    get_expected_rows,
    sort_rows,
    person,
    collect_sorted_rows,
    run_sql,
    write_register,
)


def get_household_memberships(data_dir):
    return [
        (pmi_id, tuple(home))
        for pmi_id, *home in get_expected_rows("homes_given", data_dir)
    ]


def test_shared_home_networks_match_connected_components(spark, data_dir):
    _, ids = run_sql(
        "SELECT DISTINCT pmi_id FROM addresses WHERE pmi_id IS NOT NULL", data_dir
    )
    expected = []
    for component in brute_force.find_connected_components(
        get_household_memberships(data_dir) + [(n, n) for (n,) in ids]
    ):
        member_ids = sorted(node for node in component if isinstance(node, int))
        expected += [(pmi_id, member_ids[0], len(member_ids)) for pmi_id in member_ids]
    assert collect_sorted_rows(shared_home_networks(spark, data_dir)) == sort_rows(
        expected
    )


def test_place_from_housemates_matches_breadth_first_search(spark, data_dir):
    assignments = {
        n: (tuple(place), route)
        for n, _, _, *place, route in get_expected_rows("assign_location", data_dir)
    }
    places = sorted({place for place, _ in assignments.values()})
    places.sort(key=lambda place: place[0], reverse=True)
    sources = {
        n: places.index(p)
        for n, (p, route) in assignments.items()
        if route in ("resolved", "rule")
    }
    nearest_sources = brute_force.nearest(get_household_memberships(data_dir), sources)
    nearest_places = {
        n: (hops, *places[rank]) for n, (hops, rank) in nearest_sources.items()
    }
    assert collect_sorted_rows(place_from_housemates(spark, data_dir)) == sort_rows(
        (n, route, *nearest_places.get(n, [None] * 3))
        for n, (_, route) in assignments.items()
        if n not in sources
    )


def test_null_sex_record_transitively_links_female_and_male_records(spark, tmp_path):
    folder = write_register(
        tmp_path,
        persons=[
            person(1, "F"),
            person(2, "M"),
            person(3, None),
            person(4, "F"),
            person(5, "M"),
        ],
        addresses=[
            *(address(n, "1 Test Rd") for n in (1, 2)),
            address(3, "1 TEST RD ", active=0),
            *(address(n, "2 Test Rd") for n in (4, 5)),
            *(address(n, "XXX") for n in (1, 4)),
        ],
    )
    assert collect_sorted_rows(duplicate_registrations(spark, folder)) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
    ]
