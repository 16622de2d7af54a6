"""Templates for common license notices, labelled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator

# (license ID, template, *mandatory phrases). A text must contain all of these template phrases to match the license.
Notice = tuple[str, str, *tuple[str, ...]]

_GNU_TERMS = (
    "under the terms of the {name} as published by the Free Software Foundation"
)
_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it {terms}, either version {version} of the License, or "
    "(at your option) any later version."
)
_GNU_LICENSES = (
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.0", "2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("1.0", "3.0")),
)

_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission."
)

_SPDX_TAG = "SPDX-License-Identifier:"


def _verbatim_notices(spdx_id: str, *texts: str) -> list[Notice]:
    return [(spdx_id, text, text) for text in dict.fromkeys(texts)]


def _gnu_notices() -> Iterator[Notice]:
    for family, name, versions in _GNU_LICENSES:
        terms = _GNU_TERMS.format(name=name)
        for full_version in versions:
            spdx_id = f"{family}-{full_version}"
            for version in dict.fromkeys(
                [full_version.removesuffix(".0"), full_version]
            ):
                short_forms = (
                    f"{name}, version {version}",
                    f"{name} v{version}",
                    f"version {version} of the {name}",
                )
                yield from _verbatim_notices(spdx_id, *short_forms)
                yield spdx_id, _GNU_GRANT.format(
                    terms=terms, version=version
                ), name, f"either version {version}"
                yield spdx_id, f"{terms}, version {version}", name, f"Foundation, version {version}"


def _creative_commons_notices() -> Iterator[Notice]:
    for code, terms in _CREATIVE_COMMONS_TERMS.items():
        for version in _CREATIVE_COMMONS_VERSIONS:
            name = f"Creative Commons {terms} {version}"
            legacy_name = name.replace("NoDerivatives", "NoDerivs")
            yield from _verbatim_notices(
                f"CC-{code}-{version}", f"CC {code} {version}", name, legacy_name
            )


_BASE_NOTICES = (
    ("Apache-2.0", "Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Apache License, Version 2.0",
    ),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES),
    ("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}", "endorse or promote"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    *_creative_commons_notices(),
    *_gnu_notices(),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("MIT", "under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software",
    ),
    (
        "MPL-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Mozilla Public License, v. 2.0",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)

NOTICES = (
    *_BASE_NOTICES,
    *dict.fromkeys(
        notice
        for spdx_id, *_ in _BASE_NOTICES
        for notice in _verbatim_notices(spdx_id, f"{_SPDX_TAG} {spdx_id}")
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
)
