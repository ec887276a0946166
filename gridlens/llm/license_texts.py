"""Licence statements to look for, by SPDX identifier; several texts may stand for one licence."""

from __future__ import annotations

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU = [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
       ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""

#: Words that tell the licences of a family apart, by a word that all its statements hold.
KINDS = {
    "cc": "nc sa nd", "commons": "noncommercial non commercial sharealike share alike noderivatives noderivs derivatives derivs",
    "gnu": "lesser affero",
}
#: Version numbers; a statement with one is only found with the same one.
VERSIONS = "1 2 3 4 5 v1 v2 v3"


def family_notices() -> list[tuple[str, str]]:
    """The usual notices of Creative Commons and GNU licences, of every kind and version."""
    notices = []
    for kind, words in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            old = words if version == "4.0" else words.replace("NoDerivatives", "NoDerivs")
            notices += [(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}."),
                        (f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {old} {version} {scope} License.")]
    for name, words, version in GNU:
        for number in (f"version {version}", f"v{version}"):
            notice = f"This work is licensed under the GNU {words} Public License, {number}"
            notices += [(f"{name}-only", f"{notice}."), (f"{name}-or-later", f"{notice} or later."),
                        (f"{name}-or-later", f"{notice}, or (at your option) any later version.")]
        notices.append((f"{name}-or-later", GNU_NOTICE.format(words, version)))
    return notices


LICENSE_TEXTS = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0. Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("BSD-3-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""),
    ("BSD-2-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("BSD-4-Clause", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. All
advertising materials mentioning features or use of this software must display the following acknowledgement: This product
includes software developed by the organization. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written permission."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted."""),
    ("MIT-0", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-1.1", "Licensed under the Mozilla Public License, version 1.1."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Licensed under the ISC License."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
this work."""),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
    *family_notices(),
]
