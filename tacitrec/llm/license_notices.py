"""Standard notices for common licences, as published by the licence stewards, keyed by SPDX identifier."""

# Within the GNU and Creative Commons families, notices differ only by licence name and version.
_GNU_LICENSES = (
    ("AGPL", "GNU Affero General Public License", ("3",)),
    ("GPL", "GNU General Public License", ("1", "2", "3")),
    ("LGPL", "GNU Library General Public License", ("2",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3")),
)
_CC_LICENSES = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_CC_EDITIONS = {"3.0": "Unported", "4.0": "International"}


def _build_gnu_notices(family: str, name: str, version: str) -> tuple[str, ...]:
    return (
        f"Licensed under the {name}, version {version}.",
        f"{name} Version {version}",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
        "later version.",
        *(
            f"SPDX-License-Identifier: {family}-{float(version)}-{suffix}"
            for suffix in ("only", "or-later")
        ),
    )


def _build_cc_notices(terms: str, version: str) -> tuple[str, ...]:
    name = (
        _CC_LICENSES[terms].replace("NoDerivatives", "NoDerivs")
        if version == "3.0"
        else _CC_LICENSES[terms]
    )
    return (
        f"Licensed under CC {terms} {version}.",
        f"This work is licensed under a Creative Commons {name} {version} {_CC_EDITIONS[version]} License.",
    )


NOTICE_TEMPLATES = {
    **{
        f"{family}-{float(version)}": _build_gnu_notices(family, name, version)
        for family, name, versions in _GNU_LICENSES
        for version in versions
    },
    **{
        f"CC-{terms}-{version}": _build_cc_notices(terms, version)
        for terms in _CC_LICENSES
        for version in _CC_EDITIONS
    },
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. Unless required by applicable law or agreed to in writing, software distributed "
        'under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either '
        "express or implied. See the License for the specific language governing permissions and limitations under "
        "the License.",
    ),
    "BSD-2-Clause": (
        "Released under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution.",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of "
        "its contributors may be used to endorse or promote products derived from this software without specific "
        "prior written permission.",
    ),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "CC0-1.0": (
        "This work is dedicated to the public domain under CC0 1.0 Universal.",
        "CC0 1.0 Universal",
    ),
    **{
        f"EPL-{version}": (
            f"Licensed under the Eclipse Public License, Version {version}.",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public "
            f"License {version} which is available at",
        )
        for version in ("1.0", "2.0")
    },
    **{
        f"GFDL-{version}": (
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
            f"Documentation License, Version {version} or any later version published by the Free Software Foundation; "
            "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.",
        )
        for version in ("1.2", "1.3")
    },
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LicenseRef-All-Rights-Reserved": (
        "All rights reserved.",
        "Copyright (c). All rights reserved.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    "MPL-1.1": (
        "Licensed under the Mozilla Public License, Version 1.1.",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not '
        "use this file except in compliance with the License.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, Version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
}

# This phrase also precedes many open-source licences, so it applies only when no other licence is detected.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
