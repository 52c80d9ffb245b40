"""Reference implementations of the settings queries using ElementTree."""

from tests.sequential.feeds import group_by, parse_integer

PATHS = """master/enabled master/server work/enabled work/server work/groups work/groups/group/dor/kod
    learning/enabled learning/server learning/measure_group""".split()


def find_by_path(element, path):
    for name in path.split("/"):
        if element is not None:
            element = next((child for child in element if child.tag == name), None)
    return element


def children(element):
    return [] if element is None else list(element)


def value(element):
    text_nodes = (
        [] if element is None else [element.text, *(child.tail for child in element)]
    )
    return next(
        (text for text in reversed(text_nodes) if text and text.strip(" \t\r\n")), ""
    )


def shape(element):
    return (
        None
        if element is None
        else (element.tag, value(element), [shape(child) for child in element])
    )


def parseable_versions(tables):
    return [version for version in tables.versions if version.tree is not None]


def current_settings_tree(tables):
    return next(
        (
            version.tree
            for version in reversed(parseable_versions(tables))
            if version.docform_id == 10001
        ),
        None,
    )


def is_enabled(tables, section):
    return (
        value(find_by_path(current_settings_tree(tables), f"{section}/enabled"))
        == "true"
    )


def roads(tree):
    return {
        (
            group_no,
            code,
            parse_integer(value(find_by_path(group, "time_zone")), 32) or 0,
        )
        for group_no, group in enumerate(children(find_by_path(tree, "work/groups")), 1)
        if value(find_by_path(group, "enabled")) == "true"
        for road in children(find_by_path(group, "dor"))
        if (code := parse_integer(value(road)) or 0) > 0
    }


def settings_scan(tables):
    for docform_id, versions in group_by(tables.versions, "docform_id").items():
        valid_versions = [version for version in versions if version.tree is not None]
        latest = (
            (valid_versions[-1].seq, valid_versions[-1].shablon.decode())
            if valid_versions
            else (None, None)
        )
        yield docform_id, len(versions), len(versions) - len(
            valid_versions
        ), *latest, versions[-1].tree is None


def xml_flatten(tables):
    def walk(parent, ordinals, names):
        for index, element in enumerate(parent):
            yield ".".join(map(str, [*ordinals, index])), "/".join(
                [*names, element.tag]
            ), value(element)
            yield from walk(element, [*ordinals, index], [*names, element.tag])

    return [
        (v.seq, v.docform_id, *node)
        for v in parseable_versions(tables)
        for node in walk(v.tree, [], [])
    ]


def xml_lookup(tables):
    for version in parseable_versions(tables):
        for path in PATHS:
            element = find_by_path(version.tree, path)
            subtree_size = 0 if element is None else len(list(element.iter())) - 1
            yield version.seq, version.docform_id, path, element is not None, value(
                element
            ), subtree_size


def active_groups(tables):
    latest_trees = {
        version.docform_id: version.tree for version in parseable_versions(tables)
    }
    return [
        (docform_id, *road)
        for docform_id, tree in latest_trees.items()
        for road in roads(tree)
    ]


def settings_changes(tables):
    previous_trees = {}
    for version in parseable_versions(tables):
        for section in ("master", "work", "learning"):
            old = find_by_path(previous_trees.get(version.docform_id), section)
            new = find_by_path(version.tree, section)
            if shape(old) != shape(new):
                old_enabled = value(find_by_path(old, "enabled"))
                new_enabled = value(find_by_path(new, "enabled"))
                enabled_change = (
                    None
                    if old_enabled == new_enabled
                    else "on" if new_enabled == "true" else "off"
                )
                groups_changed = section == "work" and shape(
                    find_by_path(old, "groups")
                ) != shape(find_by_path(new, "groups"))
                yield version.docform_id, version.seq, section, enabled_change, groups_changed
        previous_trees[version.docform_id] = version.tree


def active_crews(tables):
    active_roads = roads(current_settings_tree(tables))
    road_by_enterprise = {
        e.pred_id: e.dor_kod
        for e in tables.enterprises
        if e.vd_id in range(900, 1000) and e.gr_id == 70
    }
    for crew in tables.crews:
        group_numbers = [
            group_no
            for group_no, road, _ in active_roads
            if road == road_by_enterprise.get(crew.pred_id)
        ]
        if group_numbers and crew.deleted is None:
            yield crew.pred_id, crew.podr_id, road_by_enterprise[crew.pred_id], min(
                group_numbers
            )


def intake_ready(tables):
    yield len(tables.staff), is_enabled(tables, "master"), bool(
        tables.staff
    ) or not is_enabled(tables, "master")
