"""Default notice and license text templates for license detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text or notice to match. ``marker`` is an excerpt that must match word for word.

    A marker has at least three words. It distinguishes near-identical templates, such as different
    versions of the same license.
    """

    license: str
    name: str
    text: str
    marker: str = ""


# Published license texts, or distinctive excerpts from them.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction"""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software"""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {published} of the License, or (at your option) any later version."""

_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _build_gnu_templates(
    license_id: str, title: str, version: str
) -> list[LicenseTemplate]:
    full_name = f"{title}, version {version}"
    header_marker = f"{title} as published by the Free Software Foundation, either version {version}"
    return [
        LicenseTemplate(
            license_id, "notice", f"licensed under the {full_name}", full_name
        ),
        LicenseTemplate(
            license_id,
            "header",
            _GNU_HEADER.format(published=header_marker),
            header_marker,
        ),
    ]


def _build_creative_commons_templates(code: str, title: str) -> list[LicenseTemplate]:
    license_id = f"CC-{code}-4.0"
    full_name = f"Creative Commons {title} 4.0"
    return [
        LicenseTemplate(
            license_id,
            "short notice",
            f"Licensed under CC {code} 4.0",
            f"CC {code} 4.0",
        ),
        LicenseTemplate(
            license_id,
            "notice",
            f"licensed under a {full_name} International License",
            full_name,
        ),
    ]


TEMPLATES = (
    LicenseTemplate("All-rights-reserved", "notice", "All rights reserved"),
    LicenseTemplate("MIT", "release notice", "Released under the MIT License"),
    LicenseTemplate("MIT", "notice", "Licensed under the MIT License"),
    LicenseTemplate("MIT", "text", _MIT),
    LicenseTemplate(
        "Apache-2.0", "notice", "under the Apache License, Version 2.0", "Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "header", _APACHE, "Apache License, Version 2.0"),
    LicenseTemplate(
        "BSD-2-Clause",
        "text",
        f"{_BSD} This software is",
        "distribution. This software",
    ),
    LicenseTemplate(
        "BSD-3-Clause", "text", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse or promote"
    ),
    LicenseTemplate("ISC", "text", _ISC),
    LicenseTemplate("MPL-2.0", "header", _MPL, "Mozilla Public License"),
    LicenseTemplate("Unlicense", "text", _UNLICENSE),
    *(
        template
        for gnu_license in _GNU_LICENSES
        for template in _build_gnu_templates(*gnu_license)
    ),
    *(
        template
        for cc_license in _CREATIVE_COMMONS.items()
        for template in _build_creative_commons_templates(*cc_license)
    ),
)
