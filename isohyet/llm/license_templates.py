"""Templates for license detection: full texts, standard headers and one-line notices."""

from __future__ import annotations

from dataclasses import dataclass
from importlib.resources import files
from importlib.resources.abc import Traversable

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


@dataclass(frozen=True)
class LicenseTemplate:
    license: str
    text: str
    # Phrases from the text that a match must contain, such as the distinguishing name and version.
    required: tuple[str, ...] = ()


# License names used in notices, keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero"],
}

# GNU license names and versions.
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later "
    "version."
)

# Creative Commons license codes, names and versions.
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = ("3.0", "4.0")

_NOTICE_OPENINGS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "under the terms of",
)


def load_templates(folder: Traversable) -> list[LicenseTemplate]:
    """Load a template from each ``<license>.txt`` in a local folder, such as a copy of the SPDX license list."""
    text_files = sorted(
        (file for file in folder.iterdir() if file.name.endswith(".txt")), key=str
    )
    return [
        LicenseTemplate(file.name.removesuffix(".txt"), file.read_text("utf-8"))
        for file in text_files
    ]


def get_builtin_templates() -> list[LicenseTemplate]:
    templates = load_templates(files(__package__) / "license_texts")
    templates.append(LicenseTemplate(ALL_RIGHTS_RESERVED, "All rights reserved"))
    aliases_by_id = dict(_LICENSE_NAMES)
    for license_id, (name, version) in _GNU_LICENSES.items():
        header = _GNU_HEADER.format(name=name, version=version)
        templates.append(
            LicenseTemplate(license_id, header, (name, f"version {version}"))
        )
        aliases_by_id[license_id] = [f"{name}, version {version}", f"{name} v{version}"]
    for code, name in _CC_LICENSES.items():
        for version in _CC_VERSIONS:
            aliases_by_id[f"CC-{code}-{version}"] = [
                f"CC {code} {version}",
                f"Creative Commons {name} {version}",
            ]
    for license_id, aliases in aliases_by_id.items():
        articles = ("", "a ", "the ") if license_id.startswith("CC") else ("", "the ")
        templates += [
            LicenseTemplate(license_id, f"{prefix} {article}{name}", (name,))
            for name in aliases
            for prefix in _NOTICE_OPENINGS
            for article in articles
        ]
    return templates
