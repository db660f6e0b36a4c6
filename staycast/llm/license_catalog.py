"""The default catalog of recognised licences and notices."""

from collections.abc import Iterator
from itertools import product

from staycast.llm.license_texts import FULL_TEXT_DIGESTS, FULL_TEXTS

# Ordered from least to most restrictive.
CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "proprietary",
)

# Maps word prefixes that are equivalent in a licence to their canonical spelling.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

# Opening phrases of one-sentence licence notices.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
NOTICE_VERBS = ("licensed under", "released under", "distributed under")

# Licence id -> (category, version, names used in notices).
LICENSES = {
    "0BSD": ("permissive", "", ["0BSD License", "Zero-Clause BSD License"]),
    "AGPL-3.0": ("copyleft", "3", ["GNU Affero General Public License", "AGPL"]),
    "Apache-2.0": ("permissive", "2", ["Apache License", "Apache"]),
    "BSD-2-Clause": ("permissive", "", ["BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", "", ["BSD 3-Clause License"]),
    "CC-BY-4.0": ("permissive", "4", ["CC BY", "Creative Commons Attribution"]),
    "CC-BY-NC-4.0": ("non-commercial", "4", ["CC BY-NC"]),
    "CC-BY-NC-SA-4.0": ("non-commercial", "4", ["CC BY-NC-SA"]),
    "CC-BY-SA-4.0": ("copyleft", "4", ["CC BY-SA"]),
    "CC0-1.0": ("public-domain", "1", ["CC0"]),
    "GPL-2.0": ("copyleft", "2", ["GNU General Public License", "GPL"]),
    "GPL-3.0": ("copyleft", "3", ["GNU General Public License", "GPL"]),
    "ISC": ("permissive", "", ["ISC License"]),
    "LGPL-3.0": ("copyleft", "3", ["GNU Lesser General Public License", "LGPL"]),
    "MIT": ("permissive", "", ["MIT License", "MIT"]),
    "MPL-2.0": ("copyleft", "2", ["Mozilla Public License", "MPL"]),
    "Unlicense": ("public-domain", "", ["Unlicense"]),
}

ALL_RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    "proprietary",
    "All rights reserved.",
)


def known_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license_id, category, text)`` for every full text, SPDX tag and notice."""
    yield ALL_RIGHTS_RESERVED
    for license_id, (category, version, names) in LICENSES.items():
        versions = [
            f"{prefix}{version}{minor}"
            for prefix in ("", "v", "version ")
            for minor in ("", ".0")
        ]
        notices = product(
            NOTICE_SUBJECTS,
            NOTICE_VERBS,
            ("", "the"),
            names,
            versions if version else [""],
        )
        texts = [f"SPDX-License-Identifier: {license_id}", *map(" ".join, notices)]
        if license_id in FULL_TEXTS:
            titles = ("", names[0], f"The {names[0]}", f"The {names[0]} ({license_id})")
            rights_notices = ("", ALL_RIGHTS_RESERVED[-1])
            texts += map(
                "\n".join, product(titles, rights_notices, [FULL_TEXTS[license_id]])
            )
        yield from ((license_id, category, text) for text in texts)


def known_digests() -> Iterator[tuple[str, str, str]]:
    """Return ``(license_id, category, digest)`` for each licence too long to store as text."""
    return (
        (spdx_id, LICENSES[spdx_id][0], digest)
        for spdx_id, digest in FULL_TEXT_DIGESTS.items()
    )
