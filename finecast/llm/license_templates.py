"""Default license text and notice templates, labeled with their SPDX identifiers."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "reserved",
)


class LicenseTemplate(NamedTuple):
    """A license text or notice. Words in [brackets] distinguish it from similar licenses and must all match."""

    license: str
    terms: str
    text: str


# Standard texts of the short licenses, and standard header notices of the long ones.
_MIT = """[Permission] is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without [fee] is
hereby granted, provided that the above copyright notice and this permission notice [appear] in all copies."""

_BSD_2_CLAUSE = """[Redistribution] and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
[endorse] or promote products derived from this software without specific prior written permission."""

_APACHE_NOTICE = """Licensed under the [Apache] License, Version [2].0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version [{version}] of the License, or (at your option) any later
version."""

_UNLICENSE = (
    "This is free and [unencumbered] software released into the [public domain]."
)

# (SPDX prefix, name, versions) for each GNU license family.
_GNU_LICENSES = (
    ("GPL", "[GNU General] Public License", ("2", "3")),
    ("LGPL", "[GNU Lesser] General Public License", ("2.1", "3")),
    ("AGPL", "[GNU Affero] General Public License", ("3",)),
    ("GFDL", "[GNU] Free [Documentation] License", ("1.2", "1.3")),
)

# Creative Commons condition codes mapped to (name, terms), followed by their valid combinations.
_CC_CONDITIONS = {
    "BY": ("Attribution", "permissive"),
    "SA": ("ShareAlike", "copyleft"),
    "ND": ("NoDerivatives", "no-derivatives"),
    "NC": ("NonCommercial", "non-commercial"),
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _gnu_templates():
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            spdx_id = f"{family}-{float(version)}"
            yield LicenseTemplate(
                spdx_id, "copyleft", _GNU_NOTICE.format(name=name, version=version)
            )
            yield LicenseTemplate(
                spdx_id, "copyleft", f"Licensed [under] the {name}, version [{version}]"
            )


def _creative_commons_templates():
    for code in _CC_LICENSES:
        names, all_terms = zip(
            *(_CC_CONDITIONS[condition] for condition in code.split("-"))
        )
        for version in ("3.0", "4.0"):
            spdx_id = f"CC-{code}-{version}"
            terms = max(all_terms, key=TERMS.index)
            full_name = f"Creative Commons {'-'.join(names)} {version}"
            yield LicenseTemplate(
                spdx_id, terms, f"Licensed under [CC {code} {version}]"
            )
            yield LicenseTemplate(
                spdx_id, terms, f"Licensed under a [{full_name}] License"
            )


TEMPLATES = (
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("MIT", "permissive", "Licensed [under] the [MIT License]"),
    LicenseTemplate("MIT", "permissive", "Released [under] the [MIT License]"),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_2_CLAUSE),
    LicenseTemplate(
        "BSD-2-Clause", "permissive", "Licensed [under] the [BSD 2]-Clause License"
    ),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", f"{_BSD_2_CLAUSE} {_BSD_THIRD_CLAUSE}"
    ),
    LicenseTemplate(
        "BSD-3-Clause", "permissive", "Licensed [under] the [BSD 3]-Clause License"
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_NOTICE),
    LicenseTemplate(
        "Apache-2.0",
        "permissive",
        "Licensed [under] the [Apache] License, Version [2].0",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", _MOZILLA_NOTICE),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "Licensed [under] the [Mozilla] Public License, Version [2].0",
    ),
    *_gnu_templates(),
    *_creative_commons_templates(),
    LicenseTemplate("CC0-1.0", "public-domain", "Licensed under [CC0] 1.0"),
    LicenseTemplate("Unlicense", "public-domain", _UNLICENSE),
    LicenseTemplate(
        "LicenseRef-all-rights-reserved", "reserved", "[All rights reserved]"
    ),
)
